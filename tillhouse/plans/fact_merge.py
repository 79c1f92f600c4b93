"""Incremental merge into the sales fact table.

Only the order lines affected by a batch are recomputed. Bronze is scanned for their history, but only that
history is deduplicated and joined, and only the key ranges that contain changes are rewritten.

A payment can be reassigned to another order, and a sync does not retain the previous order id. A state table
next to the fact table therefore tracks each payment's order as of the last merge.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, isnull, struct, when

from tillhouse.models.gold import fact_sales, aggregate_payments_by_order
from tillhouse.models.silver import stg_order_items, stg_orders, stg_payments
from tillhouse.operators.keysets import KeySet
from tillhouse.plans.layers import Tables
from tillhouse.storage.keyed import KeyedTable
from tillhouse.storage.scratch import materialize

LINE_KEY = "order_item_id"
PAYMENT_KEY = "payment_id"

_PAYMENT_ORDERS_SCHEMA = f"{PAYMENT_KEY} bigint, order_id bigint"


def merge_into_fact(fact: KeyedTable, bronze: Tables, batch: Tables) -> DataFrame:
    """Merge a batch of order, line and payment rows, already loaded into `bronze`, and return the changes.

    Inserts and updates carry the new row; deletes carry the old one. Changes are detected by comparing with the
    stored rows, so the merge is idempotent: replaying a batch yields no changes, and a failed merge can be retried.
    """
    payment_state = KeyedTable(
        fact.path.parent / "_state" / f"{fact.path.name}_payments",
        PAYMENT_KEY,
        _PAYMENT_ORDERS_SCHEMA,
        fact.rows_per_range,
    )
    fact = fact.opened()
    payment_state.recover()
    payment_versions = KeySet(PAYMENT_KEY, batch["payments"]).filter(
        bronze["payments"], "_raw_id"
    )
    batch_payments = materialize(
        stg_payments(payment_versions).select(PAYMENT_KEY, "order_id")
    )

    has_state = fact.is_partitioned() and payment_state.exists()
    prev_orders = (
        payment_state.read_keys(batch_payments)
        if has_state
        else _init_payment_tracking(fact, payment_state, bronze)
    )
    order_ids = KeySet("order_id", batch["orders"], batch_payments, prev_orders)
    line_ids = KeySet(
        LINE_KEY,
        batch["order_items"],
        order_ids.filter(bronze["order_items"], "_raw_id"),
    )
    changes = materialize(
        _compute_changes(
            fact.read_keys(line_ids.keys), _build_fact_rows(line_ids, bronze)
        )
    )
    fact.apply(
        changes.where("change_type != 'delete'").drop("change_type"), replacing=changes
    )

    # Update the state table last, so that a retry after a crash still finds the previous order ids.
    if has_state:
        payment_state.merge(batch_payments, lambda existing: batch_payments)
    return changes


def _init_payment_tracking(
    fact: KeyedTable, payment_state: KeyedTable, bronze: Tables
) -> DataFrame:
    """Record the order of every payment, and return the orders with stale payment columns in the fact table.

    After a rebuild there is no record of which payments the fact table includes. The first merge rewrites the
    whole table anyway.
    """
    code_cols = ["payment_method", "payment_status"]
    payments = materialize(
        stg_payments(bronze["payments"]).select(PAYMENT_KEY, "order_id", *code_cols)
    )
    payment_state.replace_in_ranges(payments.select(PAYMENT_KEY, "order_id"))
    stored = aggregate_payments_by_order(fact.read()).select(
        "order_id", struct(*code_cols).alias("stored")
    )
    return stored.join(aggregate_payments_by_order(payments), "order_id", "left").where(
        col("stored") != struct(*code_cols)
    )


def _build_fact_rows(line_ids: KeySet, bronze: Tables) -> DataFrame:
    order_items = materialize(
        stg_order_items(line_ids.filter(bronze["order_items"], "_raw_id"))
    )
    order_ids = KeySet("order_id", order_items)
    payments = KeySet(
        PAYMENT_KEY, order_ids.filter(bronze["payments"], "_raw_id")
    ).filter(bronze["payments"], "_raw_id")
    orders = stg_orders(order_ids.filter(bronze["orders"], "_raw_id"))
    return fact_sales(order_items, orders, stg_payments(payments), salted=True)


def _compute_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    row = struct(new_df.columns)
    joined = old_df.select(LINE_KEY, row.alias("old")).join(
        new_df.select(LINE_KEY, row.alias("new")), LINE_KEY, "full"
    )
    change_type = (
        when(isnull("old"), "insert").when(isnull("new"), "delete").otherwise("update")
    )
    changed = joined.where("not old <=> new")
    return changed.select(
        inline(array(coalesce("new", "old"))), change_type.alias("change_type")
    )
