"""Product sales reports. Order lines with no match in the product dimension are excluded."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    desc,
    grouping,
    isnull,
    lit,
    month,
    row_number,
    struct,
    trim,
    when,
    year,
)

from tillhouse.functions.arithmetic import money_sum, or_zero, safe_divide
from tillhouse.functions.dates import date_from_key
from tillhouse.functions.text import empty_to_null, slugify
from tillhouse.operators.cooccurrence import find_frequent_pairs
from tillhouse.operators.reshape import long_to_wide
from tillhouse.storage.scratch import materialize


def monthly_category_sales(category_sales: DataFrame) -> DataFrame:
    """Aggregate sales, units and orders by month and category. The input must be at order-category grain."""
    order_date = date_from_key("date_key")
    dated_sales = category_sales.where("date_key is not null").withColumns(
        {"year": year(order_date), "month": month(order_date)}
    )
    return dated_sales.groupBy("year", "month", "category").agg(
        *_sales_aggregates(), count("*").alias("order_count")
    )


def product_performance(
    product_sales: DataFrame, dim_product: DataFrame, by: str = "category"
) -> DataFrame:
    """Aggregate sales, units and orders per product and per value of the attribute `by` in a single pass.

    `product_sales` is the fact table at order-product grain. One row is flagged per order and group, so order
    counts are additive at both grains and no distinct count is needed.
    """
    is_first_in_group = (
        row_number().over(Window.partitionBy("order_id", by).orderBy("product_id")) == 1
    )
    sales_by_product = product_sales.withColumn("stands", is_first_in_group).groupBy(
        "product_id"
    )
    totals = sales_by_product.agg(
        *_sales_aggregates(),
        count("*").alias("orders"),
        count_if("stands").alias("group_orders")
    )
    products = dim_product.join(totals, "product_id", "left")

    columns = [by, "product_id", "product_name"]
    is_subtotal = grouping("product_id") == 1
    order_count = or_zero(
        when(is_subtotal, F.sum("group_orders")).otherwise(F.sum("orders"))
    )
    rollup_df = products.groupingSets([columns, [by]], *columns).agg(
        *_sales_aggregates(), order_count.alias("order_count")
    )
    return rollup_df.select(
        when(isnull("product_id"), by).otherwise("product").alias("grain"), "*"
    )


def top_products_by_category(
    fact: DataFrame, dim_product: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top sellers per year and category with their sales share, breaking ties by lowest product ID."""
    dated_sales = fact.where("date_key is not null").withColumn(
        "year", year(date_from_key("date_key"))
    )
    yearly_sales = dated_sales.groupBy("year", "product_key").agg(
        money_sum("line_amount").alias("sales_amount")
    )
    products = yearly_sales.join(dim_product, "product_key").withColumn(
        "chart", struct("year", "category")
    )
    totals = products.groupBy("chart").agg(
        F.sum("sales_amount").cast("double").alias("chart_sales")
    )
    # Filtering on the rank lets each task shuffle only its local top N rows per category.
    rank = row_number().over(
        Window.partitionBy("chart").orderBy(desc("sales_amount"), "product_id")
    )
    top_products = products.withColumn("position", rank).where(col("position") <= top_n)
    share = safe_divide("sales_amount", "chart_sales").alias("sales_share")
    return top_products.join(totals, "chart").select(
        "year", "category", "position", "product_id", "sales_amount", share
    )


def units_by_brand_and_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """Pivot units sold to one row per brand, with a `units_<slug>` column for each category that has sales."""
    product_units = (
        items.groupBy("product_id")
        .agg(F.sum("quantity").alias("units"))
        .join(products, "product_id")
    )
    pivot_label = concat(lit("units_"), empty_to_null(slugify(trim("category"))))
    labelled_df = product_units.select(
        trim("brand").alias("brand"), pivot_label.alias("name"), "units"
    ).where("name is not null")
    long_df = materialize(
        labelled_df.groupBy("brand", "name").agg(F.sum("units").alias("units"))
    )
    return long_to_wide(long_df, ["brand"], "name", "units")


def products_bought_together(items: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least `min_orders` orders. Lift above 1 means more often than chance."""
    basket_items = (
        items.select("order_id", "product_id").toDF("basket", "item").dropna()
    )
    lift_denominator = col("baskets_a").cast("double") * col("baskets_b")
    return find_frequent_pairs(basket_items, min_orders).select(
        col("a").alias("product_a"),
        col("b").alias("product_b"),
        col("shared").alias("pair_orders"),
        col("baskets_a").alias("orders_a"),
        col("baskets_b").alias("orders_b"),
        (col("shared").cast("double") * col("all_baskets") / lift_denominator).alias(
            "lift"
        ),
    )


def _sales_aggregates() -> list[Column]:
    return [
        money_sum("sales_amount").alias("sales_amount"),
        or_zero(F.sum("units")).alias("units"),
    ]
