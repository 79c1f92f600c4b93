"""Table operators: generic DataFrame transformations with no shop-specific logic."""
