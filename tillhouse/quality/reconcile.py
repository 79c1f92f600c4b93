"""Source-to-target reconciliation: compare loaded data with the source and locate mismatches."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, equal_null, expr, isnull, struct, when

from tillhouse.functions.arithmetic import MONEY_TOTAL_TYPE, or_zero
from tillhouse.models.gold import line_amount, order_sales, aggregate_lines_by_order
from tillhouse.models.star import Star
from tillhouse.operators.unions import union_all
from tillhouse.shop import Entity
from tillhouse.sources.bronze import bronze_schema, get_latest_rows

RECONCILED_TABLES = ("customers", "products", "order_items")


def reconcile(
    source: DataFrame,
    target: DataFrame,
    measures: Mapping[str, Column],
    group_by: Sequence[str] = (),
    value_type: str = MONEY_TOTAL_TYPE,
) -> DataFrame:
    """Compute the same aggregates on source and target, and compare them per group and `measure`.

    A missing value counts as 0, but a group present on only one side is never `ok`.
    """
    aggregated = [
        _figures(table, measures, group_by, value_type) for table in (source, target)
    ]
    return _compare(*aggregated, group_by, value_type)


def compute_source_measures(name: str, table: DataFrame) -> DataFrame:
    """Compute the (`measure`, `value`) rows for a source table in `RECONCILED_TABLES`."""
    df = (
        aggregate_lines_by_order(table.select("*", line_amount()))
        if name == "order_items"
        else table
    )
    return _figures(df, _table_measures(name))


def reconcile_measures(source_measures: DataFrame, star: Star) -> DataFrame:
    """Compare `compute_source_measures` output, possibly captured earlier, with the current star schema."""
    targets = zip(
        RECONCILED_TABLES,
        (star.dim_customer, star.dim_product, star.order_sums),
        strict=True,
    )
    return _compare(
        source_measures,
        union_all(_figures(table, _table_measures(name)) for name, table in targets),
    )


def reconcile_source_target(source: Mapping[str, DataFrame], star: Star) -> DataFrame:
    """Reconcile seven counts and sums of source customers, products and order lines against the star schema."""
    return reconcile_measures(
        union_all(
            compute_source_measures(name, source[name]) for name in RECONCILED_TABLES
        ),
        star,
    )


def reconcile_daily_sales(source: Mapping[str, DataFrame], star: Star) -> DataFrame:
    """Reconcile lines, units and sales per order date to narrow down a mismatch in the totals."""
    source_orders = order_sales(source["order_items"], source["orders"])
    return reconcile(source_orders, star.order_sales, _sales_measures(), ["date_key"])


def reconcile_order_totals(
    orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return orders whose total differs from the sum of their lines or from the sum of their payments."""
    lines = items.groupBy("order_id").agg(
        F.sum(line_amount()).cast(MONEY_TOTAL_TYPE).alias("lines_total")
    )
    paid = payments.groupBy("order_id").agg(
        F.sum("amount").cast(MONEY_TOTAL_TYPE).alias("payments_total")
    )
    totals = (
        orders.select("order_id", "total_amount")
        .join(lines, "order_id", "left")
        .join(paid, "order_id", "left")
    )
    match_flags = {
        f"{side}_ok": expr(f"({side}_total = total_amount) is true")
        for side in ("lines", "payments")
    }
    return totals.withColumns(match_flags).where("not (lines_ok and payments_ok)")


def find_sync_drift(source: DataFrame, bronze: DataFrame, entity: Entity) -> DataFrame:
    """Return rows that differ between source and bronze but that an incremental sync will never pick up.

    `problem` is deleted (only in bronze), missing (only in the source), stale (different change time) or altered
    (same change time, different values). Only a full refresh repairs them.
    """
    if entity.change_time is None:
        raise ValueError(
            f"{entity.name} has no change time; compare it with check_equality instead"
        )
    bronze_types = {field.name: field.dataType for field in bronze_schema(entity)}
    value_cols = [
        name for name in entity.columns if name not in (entity.key, entity.change_time)
    ]
    values = struct(
        [col(name).cast(bronze_types[name]).alias(name) for name in value_cols]
    )

    def project(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            entity.key,
            col(entity.change_time).alias(f"{name}_updated_at"),
            values.alias(name),
        )

    joined = project(source, "source").join(
        project(get_latest_rows(bronze, entity), "landed"), entity.key, "full"
    )
    cursor = bronze.agg(F.max(entity.change_time)).scalar()
    drift_type = (
        when(isnull("source"), "deleted")
        .when(~(col("source_updated_at") < cursor).eqNullSafe(True), None)
        .when(isnull("landed"), "missing")
        .when(~equal_null("source_updated_at", "landed_updated_at"), "stale")
        .when(col("source") != col("landed"), "altered")
    )
    classified = joined.select(
        entity.key,
        drift_type.alias("problem"),
        "source_updated_at",
        "landed_updated_at",
    )
    return classified.where("problem is not null")


def _figures(
    df: DataFrame,
    measures: Mapping[str, Column],
    group_by: Sequence[str] = (),
    value_type: str = MONEY_TOTAL_TYPE,
) -> DataFrame:
    aggregates = [
        or_zero(aggregate).cast(value_type).alias(name)
        for name, aggregate in measures.items()
    ]
    return (
        df.groupBy(*group_by)
        .agg(*aggregates)
        .unpivot(list(group_by), list(measures), "measure", "value")
    )


def _compare(
    source: DataFrame,
    target: DataFrame,
    group_by: Sequence[str] = (),
    value_type: str = MONEY_TOTAL_TYPE,
) -> DataFrame:
    source = source.withColumnRenamed("value", "source")
    target = target.withColumnRenamed("value", "target")
    combined = source.unionByName(target, allowMissingColumns=True)
    source_value = F.max("source")
    target_value = F.max("target")
    return combined.groupBy(*group_by, "measure").agg(
        or_zero(source_value).alias("source_value"),
        or_zero(target_value).alias("target_value"),
        (or_zero(target_value) - or_zero(source_value))
        .cast(value_type)
        .alias("difference"),
        source_value.eqNullSafe(target_value).alias("ok"),
    )


def _table_measures(name: str) -> dict[str, Column]:
    if name == "order_items":
        return {**_sales_measures(), "orders": count("*")}
    return {name: count("*")} | (
        {"list_prices": F.sum("price")} if name == "products" else {}
    )


def _sales_measures() -> dict[str, Column]:
    return {
        "lines": F.sum("line_count"),
        "units": F.sum("units"),
        "sales": F.sum("sales_amount"),
    }
