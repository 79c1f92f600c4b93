"""Silver layer: one typed, standardised row per source key.

Each model keeps the latest ingested version of each key, conforms it to the source schema, and standardises
its text. Nothing is imputed: nulls and unknown codes are preserved so that data quality tests can detect them.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, trim, when

from tillhouse.functions.text import trim_lower, trim_title, trim_upper
from tillhouse.operators.projection import conform_types, standardize_text
from tillhouse.shop import CUSTOMERS, ORDER_ITEMS, ORDERS, PAYMENTS, PRODUCTS, Entity
from tillhouse.sources.bronze import get_latest_rows

TEXT_RULES = {
    CUSTOMERS.name: {
        "first_name": trim,
        "last_name": trim,
        "email": trim_lower,
        "phone": trim,
        "city": trim_title,
        "country": trim_upper,
    },
    PRODUCTS.name: {"product_name": trim, "category": trim_title, "brand": trim},
    ORDERS.name: {"status": trim_upper},
    ORDER_ITEMS.name: {},
    PAYMENTS.name: {"payment_method": trim_upper, "payment_status": trim_upper},
}


def model_name(entity_name: str) -> str:
    return f"stg_{entity_name}"


def stage(bronze: DataFrame, entity: Entity, few_duplicates: bool = False) -> DataFrame:
    """Build an entity's silver model. A value that overflows its type fails the run, unless its row is superseded.

    `few_duplicates` is passed through to `get_latest_rows`.
    """
    typed = conform_types(
        _deduplicate_and_cast_amounts(bronze, entity, few_duplicates), entity.columns
    )
    return standardize_text(typed, TEXT_RULES[entity.name])


def stg_customers(bronze: DataFrame) -> DataFrame:
    """Return current customers, with a lower-case email, a title-case city and an upper-case country."""
    return stage(bronze, CUSTOMERS)


def stg_products(bronze: DataFrame) -> DataFrame:
    """Return current products, with a title-case category and the price rounded to cents."""
    return stage(bronze, PRODUCTS)


def stg_orders(bronze: DataFrame) -> DataFrame:
    """Return current orders, with an upper-case status and the total rounded to cents."""
    return stage(bronze, ORDERS)


def stg_order_items(bronze: DataFrame) -> DataFrame:
    """Return deduplicated order lines. They have no update timestamp, so the last ingested row is kept."""
    return stage(bronze, ORDER_ITEMS)


def stg_payments(bronze: DataFrame) -> DataFrame:
    """Return current payments, with an upper-case method and status and the amount rounded to cents."""
    return stage(bronze, PAYMENTS)


def _deduplicate_and_cast_amounts(
    bronze: DataFrame, entity: Entity, few_duplicates: bool
) -> DataFrame:
    """Keep the latest row per key, downcasting amounts first because wide decimals are slow to sort and shuffle.

    An amount that overflows is carried as a string and cast only if its row is kept after deduplication.
    """
    downcast_columns, restored_columns = {}, {}
    for name, data_type in entity.columns.items():
        if data_type.startswith("decimal"):
            amount = col(name).try_cast(data_type)
            overflow_column = f"_unfit_{name}"
            downcast_columns |= {
                name: amount,
                overflow_column: when(amount.isNull(), col(name).cast("string")),
            }
            restored_columns[name] = coalesce(
                name, col(overflow_column).cast(data_type)
            )
    return get_latest_rows(
        bronze.withColumns(downcast_columns), entity, few_duplicates
    ).withColumns(restored_columns)
