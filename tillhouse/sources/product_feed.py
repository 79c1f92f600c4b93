"""Ingestion of the catalogue service feed: raw JSON responses, each with a `payload_id` and `fetched_at` timestamp."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    row_number,
    shiftleft,
    when,
)

from tillhouse.functions.strict_json import (
    as_boolean,
    as_integer,
    as_number,
    as_string,
    as_written_decimal,
    parse_object,
)
from tillhouse.operators.dedup import latest_per_key
from tillhouse.operators.joins import lookup_join
from tillhouse.shop import PRODUCTS
from tillhouse.sources.quarantine import REJECT_REASON, load_or_quarantine
from tillhouse.sources.sync import with_upsert_actions
from tillhouse.sources.text_files import read_lines_with_position
from tillhouse.storage.keyed import KeyedTable
from tillhouse.storage.scratch import materialize
from tillhouse.storage.tables import Table

# Partial payload schemas. The parser skips other fields, such as the long description.
PRODUCT_FIELDS = "id variant, title variant, price variant, category variant, brand variant, stock struct<available: variant>"
ROUTE_FIELDS = "origin struct<lat: variant, lon: variant>, depot struct<name: variant, lat: variant, lon: variant>"

_POSITION_BITS = 40


def read_response_files(spark: SparkSession, path: str) -> DataFrame:
    """Read responses from JSON Lines files, using each file's modification time as `fetched_at`.

    Each line gets a unique `payload_id`, ordered by file modification time, path and position within the file.
    """
    lines = materialize(read_lines_with_position(spark, path))
    file_number = (
        row_number().over(Window.orderBy("written_at", "file_path")).cast("bigint")
    )
    file_base_ids = lines.where("is_first").select(
        "file_path", shiftleft(file_number, _POSITION_BITS).alias("first_id")
    )
    return lookup_join(lines, file_base_ids, "file_path").selectExpr(
        "first_id + position as payload_id",
        "written_at as fetched_at",
        "line as payload",
    )


def parse_products(feed: DataFrame) -> DataFrame:
    """Parse each response into product columns and set `reject_reason` on invalid records."""
    parsed_df = feed.withColumn("_body", parse_object("payload", PRODUCT_FIELDS))
    products = parsed_df.withColumns(
        {
            "product_id": as_integer("_body.id"),
            "product_name": as_string("_body.title"),
            "category": as_string("_body.category"),
            "brand": as_string("_body.brand"),
            "price": as_written_decimal(
                "_body.price", "payload", "price", PRODUCTS.columns["price"]
            ),
            "in_stock": coalesce(as_boolean("_body.stock.available"), lit(True)),
            "updated_at": col("fetched_at"),
        }
    )
    reason = (
        when(col("_body").isNull(), "not a JSON object")
        .when(col("product_id").isNull(), "invalid id")
        .when(col("product_name").isNull(), "invalid title")
        .when(col("price").isNull() | (col("price") < 0), "invalid price")
    )
    return products.withColumn(REJECT_REASON, reason).drop("_body")


def load_json(feed: DataFrame, target: Table, quarantine: Table) -> DataFrame:
    """Load valid responses into `target` as product rows, routing invalid responses to `quarantine`."""
    columns = ["payload_id", *PRODUCTS.columns]
    return load_or_quarantine(
        parse_products(feed), columns, target, ["payload_id", "payload"], quarantine
    )


def upsert_products(products: KeyedTable, valid_df: DataFrame) -> DataFrame:
    """Upsert the latest valid record for each product, unless the existing row is newer.

    Returns the updated table with the `action` taken on each row.
    """
    key = PRODUCTS.key
    products.recover()
    latest_df = latest_per_key(valid_df, [key], ["updated_at", "payload_id"])
    existing_timestamps = products.read_keys(valid_df).select(
        key, col("updated_at").alias("stored_at")
    )
    joined_df = latest_df.join(existing_timestamps, key, "left")
    upserts = materialize(
        joined_df.where("stored_at is null or updated_at >= stored_at")
    )
    product_rows = upserts.select(*PRODUCTS.columns)
    products.apply(product_rows, replacing=product_rows)
    return with_upsert_actions(
        products.read(), product_rows, upserts.where("stored_at is not null"), key
    )


def shipping_routes(feed: DataFrame) -> DataFrame:
    """Extract each response's depot name and origin and depot coordinates. Non-numeric coordinates become null."""
    locations = feed.select(inline(array(parse_object("payload", ROUTE_FIELDS))))
    coordinates = [
        as_number(f"{location}.{axis}", "double").alias(f"{location}_{axis}")
        for location in ("origin", "depot")
        for axis in ("lat", "lon")
    ]
    return locations.select(
        col("depot.name").cast("string").alias("depot_name"), *coordinates
    )
