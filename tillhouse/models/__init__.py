"""Transformations for the shop's medallion layers: bronze to silver and silver to gold."""
