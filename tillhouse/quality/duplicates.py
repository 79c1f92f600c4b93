"""Duplicate customer detection: find accounts with different ids that belong to the same person."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    trim,
    when,
)

from tillhouse.functions.text import empty_to_null, trim_lower
from tillhouse.operators.components import connected_components, shared_value_edges
from tillhouse.operators.joins import salted_lookup_join

# Placeholder numbers that staff enter for unrelated customers, such as the shop counter's phone number.
SHARED_PHONES = ("+999 000 0000000",)


def find_duplicate_customers(
    customers: DataFrame, shared_phones: Sequence[str] = SHARED_PHONES
) -> DataFrame:
    """Return each account with its `group_id` (the lowest customer id in its group) and `group_size`.

    A group is a connected component of accounts linked by matching emails or phone numbers.
    """
    phone = trim("phone")
    contacts = array(
        concat(lit("email:"), empty_to_null(trim_lower("email"))),
        concat(lit("phone:"), when(~phone.isin("", *shared_phones), phone)),
    )
    customer_contacts = customers.select(
        "customer_id", explode(contacts).alias("contact")
    )
    edges = shared_value_edges(customer_contacts, "customer_id", "contact")
    duplicates = connected_components(edges).toDF("customer_id", "group_id")

    group_sizes = duplicates.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    canonical_accounts = group_sizes.withColumn("customer_id", col("group_id"))
    grouped = salted_lookup_join(
        duplicates, group_sizes, "group_id", ["customer_id"]
    ).unionByName(canonical_accounts)
    accounts = (
        customers.select("customer_id")
        .join(grouped, "customer_id", "left")
        .fillna({"group_size": 1})
    )
    return accounts.select(
        "customer_id",
        coalesce("group_id", "customer_id").alias("group_id"),
        "group_size",
    )
