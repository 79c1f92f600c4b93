"""Business reports.

Star schema reports read the gold layer at `root`. Without a root, they run as a single query over bronze
and write nothing.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.inputs import LayerReader
from tillhouse.reports import (
    categories,
    customers,
    dashboard,
    estimates,
    forecast,
    payments,
    prices,
    products,
    segments,
)
from tillhouse.shop import PRODUCTS
from tillhouse.sources.folder import read_table, read_tables


def dashboard_kpis(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the dashboard KPIs: gross sales, orders, registered customers and purchasing customers."""
    star = LayerReader(spark, data_dir, root).star()
    return dashboard.dashboard_kpis(star.order_sales, star.dim_customer)


def sales_trend(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Aggregate sales and orders by day, month, quarter and year, zero-filling empty periods."""
    star = LayerReader(spark, data_dir, root).star()
    return dashboard.sales_trend(star.order_sales, star.dim_date)


def monthly_category_sales(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Aggregate sales, units and orders by month and product category."""
    return products.monthly_category_sales(
        LayerReader(spark, data_dir, root).star().product_sales("category")
    )


def product_performance(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Aggregate sales, units and orders by product and by category, including those with no sales."""
    star = LayerReader(spark, data_dir, root).star()
    return products.product_performance(
        star.product_sales("product_id", "category"), star.dim_product
    )


def top_products_by_category(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the ten best-selling products per category and year, with their share of category sales."""
    star = LayerReader(spark, data_dir, root).star()
    return products.top_products_by_category(star.sales_lines, star.dim_product)


def sales_by_geography(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Aggregate quarterly sales, orders and buyers by customer country and city."""
    star = LayerReader(spark, data_dir, root).star()
    return customers.sales_by_geography(star.order_sales, star.dim_customer)


def sales_by_payment(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Aggregate monthly gross sales by payment method, split into paid, pending, refunded and unsettled."""
    return payments.sales_by_payment(
        LayerReader(spark, data_dir, root).star().paid_order_sales
    )


def price_history_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each product's list price history from bronze, with the sales and discounts at each price."""
    reader = LayerReader(spark, data_dir)
    lines_df = reader.star().sales_lines.withColumnRenamed("product_key", PRODUCTS.key)
    return prices.sales_by_price_period(
        prices.price_periods(reader.bronze(PRODUCTS)), lines_df
    )


def customer_cohorts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return buyer counts and sales for each monthly sign-up cohort in each subsequent month."""
    star = LayerReader(spark, data_dir, root).star()
    return customers.customer_cohorts(star.order_sales, star.dim_customer)


def approx_dashboard_counts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return approximate distinct counts of orders, buyers and products by month, by year and overall."""
    return estimates.approx_dashboard_counts(
        LayerReader(spark, data_dir, root).star().sales_lines
    )


def approx_line_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of line amounts per month to monitor distribution drift."""
    lines_df, orders_df = read_tables(spark, data_dir, "src_order_items", "src_orders")
    return estimates.approx_line_amount_quantiles(lines_df, orders_df)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least three orders, with their lift."""
    return products.products_bought_together(
        read_table(spark, data_dir, "src_order_items")
    )


def sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a daily sales forecast on the last four weeks, using a model trained on all earlier days."""
    orders_df, lines_df = read_tables(spark, data_dir, "src_orders", "src_order_items")
    return forecast.backtest(forecast.daily_sales(orders_df, lines_df))


def product_category_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every product. Use the test split to evaluate prediction accuracy."""
    labelled_df = categories.label_products(read_table(spark, data_dir, "src_products"))
    predictions_df = categories.predict_categories(
        labelled_df, train=labelled_df.where("split_name = 'train'")
    )
    return predictions_df.select("product_id", "split_name", "label", "predicted")


def customer_segments(
    spark: SparkSession, data_dir: str, max_iterations: int = segments.MAX_ITERATIONS
) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and monetary value (RFM) for campaign targeting."""
    profiles_df = segments.build_rfm_profiles(read_table(spark, data_dir, "src_orders"))
    return segments.segment_customers(profiles_df, max_iterations=max_iterations)
