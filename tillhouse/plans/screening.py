"""Build a silver layer that passes all its tests by quarantining invalid rows.

The nightly run stops when a silver test fails. If the data cannot be fixed at the source in time, this lets
gold be built from the valid rows. Rejections cascade: the orders of a rejected customer become orphans.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from tillhouse.models.silver import model_name, stage
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.summaries import count_by
from tillhouse.operators.unions import union_relations
from tillhouse.plans.layers import Tables
from tillhouse.quality.layer_tests import silver_not_null_columns
from tillhouse.shop import ENTITIES, Entity
from tillhouse.sources.quarantine import REJECT_REASON, load_or_quarantine
from tillhouse.storage.lakehouse import QUARANTINE, SILVER, Lakehouse

ACCEPTED = "accepted"


def write_validated_silver(
    lakehouse: Lakehouse, bronze: Callable[[Entity], DataFrame]
) -> DataFrame:
    """Write valid rows to silver and invalid rows to quarantine, and return row counts by `model` and `verdict`."""
    valid_tables, results = {}, {}
    for entity in ENTITIES:
        name = model_name(entity.name)
        columns = list(entity.columns)
        quarantine = lakehouse.table(QUARANTINE, name)
        checked_df = validate_rows(stage(bronze(entity), entity), entity, valid_tables)
        valid_df = load_or_quarantine(
            checked_df, columns, lakehouse.table(SILVER, name), columns, quarantine
        )
        valid_tables[entity.name] = valid_df
        results[name] = valid_df.select(lit(ACCEPTED).alias("verdict")).union(
            quarantine.read().select(REJECT_REASON)
        )
    return count_by(
        union_relations(results, source_column_name="model"), "model", "verdict"
    )


def validate_rows(df: DataFrame, entity: Entity, parent_tables: Tables) -> DataFrame:
    """Add a `reject_reason` column to a silver model: the first test each row fails, or null if it passes all."""
    fail_conditions = {
        f"{column}.not_null": isnull(column)
        for column in silver_not_null_columns(entity)
    }
    fail_conditions |= {
        f"{column}.accepted_values": ~col(column).isin(*codes)
        for column, codes in entity.codes.items()
    }
    for column, parent in entity.parents.items():
        df = lookup_join(
            df,
            parent_tables[parent].select(column, lit(True).alias(f"_in_{parent}")),
            column,
            "left",
        )
        fail_conditions[f"{column}.relationships"] = isnull(f"_in_{parent}")
    reason = coalesce(
        *[when(condition, test) for test, condition in fail_conditions.items()]
    )
    return df.select(*entity.columns, reason.alias(REJECT_REASON))
