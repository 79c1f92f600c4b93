"""Data quality tests that gate silver and gold, and bronze tests that mirror the source database's constraints."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull
from pyspark.sql.types import IntegralType

from tillhouse.models.silver import model_name
from tillhouse.operators.sieve import KeyViolationFilter
from tillhouse.operators.summaries import count_rows_per_table
from tillhouse.operators.unions import union_all
from tillhouse.quality.rows import is_out_of_range
from tillhouse.quality.suite import BadRows, Check
from tillhouse.quality.values import check_accepted_values
from tillhouse.shop import CUSTOMERS, ENTITIES, PRODUCTS, Entity, get_child_entities

# Non-key silver columns that gold requires to be non-null.
_REQUIRED_COLUMNS = {CUSTOMERS.name: ["email"], PRODUCTS.name: ["price"]}


@dataclass(frozen=True)
class _UniqueKey:
    """A unique column of `model` that its `children` reference as a foreign key."""

    model: str
    column: str
    children: Sequence[str]
    link_test: str

    @property
    def models(self) -> list[str]:
        return [self.model, *self.children]

    def checks(
        self, key_counts: DataFrame, where: Column | None = None
    ) -> Iterator[Check]:
        """Yield the uniqueness and foreign key checks, based on each key value's row count per model."""
        make_check = partial(_labelled_check, table=key_counts, where=where)
        yield make_check(
            self.model, self.column, "unique", bad_rows=col(self.model) > 1
        )
        for child in self.children:
            is_orphan = (col(self.model) == 0) & (col(child) > 0)
            yield make_check(
                child, self.column, self.link_test, bad_rows=is_orphan, weight=child
            )


class ColumnTests:
    """A collection of column tests on named tables, labelled by `model`, `column_name` and `test_name`.

    cleaned: whether the tables are materialized and most of their keys are valid. If so, key tests count only the
        candidate violations selected by a `KeyViolationFilter`. The results are the same either way.
    stack_keys: run all integer keys through one filter, which scans each table once regardless of its number of
        keys. The results are the same, but the failing rows for these keys have the columns `key_number` and `value`.
    """

    def __init__(
        self,
        tables: Mapping[str, DataFrame],
        cleaned: bool = False,
        stack_keys: bool = False,
    ):
        self._tables = tables
        self._cleaned = cleaned
        self._stack_keys = stack_keys
        self._checks: list[Check] = []
        self._stacked: list[_UniqueKey] = []

    def __iter__(self) -> Iterator[Check]:
        yield from self._checks
        if self._stacked:
            key_counts = self._stacked_counts()
            for index, key in enumerate(self._stacked):
                yield from key.checks(key_counts, where=col("key_number") == index)

    def add(self, model: str, column: str, test: str, bad_rows: BadRows) -> None:
        """Add a custom test, defined by a condition or a function as in `Check`."""
        self._checks.append(
            _labelled_check(
                model, column, test, table=self._tables[model], bad_rows=bad_rows
            )
        )

    def not_null(self, model: str, *columns: str) -> None:
        """Add a not-null test for each column."""
        for column in columns:
            self.add(model, column, "not_null", isnull(column))

    def accepts(self, model: str, column: str, values: Sequence[str]) -> None:
        """Add a test that every non-null value in the column is one of `values`."""
        self.add(
            model,
            column,
            "accepted_values",
            partial(check_accepted_values, column=column, values=values),
        )

    def unique(
        self,
        model: str,
        column: str,
        parent_of: Sequence[str] = (),
        link_test: str = "relationships",
    ) -> None:
        """Add a uniqueness test for the column, and a foreign key test for each child model in `parent_of`.

        These tests all use one table of row counts per key value, so the models are never joined to each other.
        """
        key = _UniqueKey(model, column, parent_of, link_test)
        tables = {name: self._tables[name] for name in key.models}
        if self._stack_keys and all(
            isinstance(df.schema[column].dataType, IntegralType)
            for df in tables.values()
        ):
            self._stacked.append(key)
            return
        if self._cleaned:
            key_filter = KeyViolationFilter(
                column, tables[model], [tables[child] for child in parent_of]
            )
            tables = {
                name: key_filter.suspects(table) for name, table in tables.items()
            }
        self._checks += key.checks(
            count_rows_per_table(tables, [column]).where(isnotnull(column))
        )

    def _stacked_counts(self) -> DataFrame:
        """Return row counts per model for each stacked key `value` that is a candidate violation."""
        models = dict.fromkeys(model for key in self._stacked for model in key.models)
        key_values = {model: self._key_values(model) for model in models}
        key_filter = KeyViolationFilter(
            "value",
            union_all(key_values.values()),
            group_by=["key_number"],
            owned=col("owned"),
        )
        candidates = {
            model: key_filter.suspects(df) for model, df in key_values.items()
        }
        return count_rows_per_table(candidates, ["key_number", "value"])

    def _key_values(self, model: str) -> DataFrame:
        """Unpivot the model's stacked keys. `owned` is true for its unique keys and false for its foreign keys."""
        keys = {
            index: key for index, key in enumerate(self._stacked) if model in key.models
        }
        columns = [
            col(key.column).cast("bigint").alias(str(index))
            for index, key in keys.items()
        ]
        unique_key_indices = [
            index for index, key in keys.items() if key.model == model
        ]
        key_number = col("key_number").cast("int")
        unpivoted = (
            self._tables[model].select(columns).unpivot([], None, "key_number", "value")
        )
        return unpivoted.withColumns(
            {"key_number": key_number, "owned": key_number.isin(unique_key_indices)}
        )


def _labelled_check(model: str, column: str, test: str, **definition: Any) -> Check:
    labels = {"model": model, "column_name": column, "test_name": test}
    return Check(".".join(labels.values()), labels=labels, **definition)


def silver_not_null_columns(entity: Entity) -> list[str]:
    """Return the columns of the entity's silver model that have a not-null test."""
    return [entity.key, *entity.parents, *_REQUIRED_COLUMNS.get(entity.name, [])]


def silver_checks(
    silver: Mapping[str, DataFrame], stack_keys: bool = False
) -> ColumnTests:
    """Build the 23 tests for the five silver models."""
    tests = ColumnTests(silver, cleaned=True, stack_keys=stack_keys)
    for entity in ENTITIES:
        model = model_name(entity.name)
        tests.not_null(model, *silver_not_null_columns(entity))
        tests.unique(
            model,
            entity.key,
            parent_of=[model_name(child.name) for child in get_child_entities(entity)],
        )
        for column, codes in entity.codes.items():
            tests.accepts(model, column, codes)
    return tests


def gold_checks(gold: Mapping[str, DataFrame], stack_keys: bool = False) -> ColumnTests:
    """Build the 21 tests for the star schema.

    A null id hashes to a non-null surrogate key, so it fails the foreign key test rather than the not-null test.
    """
    tests = ColumnTests(gold, cleaned=True, stack_keys=stack_keys)
    tests.not_null("dim_customer", "customer_key", "customer_id")
    tests.unique("dim_customer", "customer_key", parent_of=["fact_sales"])
    tests.unique("dim_customer", "customer_id")
    tests.not_null("dim_product", "product_key", "product_id")
    tests.unique("dim_product", "product_key", parent_of=["fact_sales"])
    tests.unique("dim_product", "product_id")
    tests.not_null("dim_date", "date_key", "date")
    tests.unique("dim_date", "date_key", parent_of=["fact_sales"])
    tests.not_null(
        "fact_sales",
        "sales_key",
        "customer_key",
        "product_key",
        "date_key",
        "quantity",
        "line_amount",
    )
    tests.unique("fact_sales", "sales_key")
    return tests


def source_constraints(tables: Mapping[str, DataFrame]) -> ColumnTests:
    """Build tests for the 40 constraints that the source database enforces. `tables` is keyed by entity name."""
    tests = ColumnTests(tables)
    for entity in ENTITIES:
        tests.not_null(entity.name, *entity.required)
        tests.unique(
            entity.name,
            entity.key,
            [child.name for child in get_child_entities(entity)],
            link_test="foreign_key",
        )
    tests.unique("customers", "email")
    tests.add("products", "price", "value_range", is_out_of_range("price", min_value=0))
    tests.add(
        "order_items",
        "quantity",
        "value_range",
        is_out_of_range("quantity", min_value=0, inclusive=False),
    )
    return tests
