"""The nightly run: sync bronze, rebuild and test silver, rebuild and test gold, reconcile with the source."""

import logging
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cache, partial
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, least, lit, unix_micros

from tillhouse.functions.arithmetic import MONEY_TOTAL_TYPE
from tillhouse.models import gold, silver
from tillhouse.models.star import StoredStar
from tillhouse.operators.literals import literal_table
from tillhouse.plans.journal import RunJournal
from tillhouse.plans.layers import Tables, build_gold_models, silver_models, sync_entity
from tillhouse.quality.layer_tests import ColumnTests, gold_checks, silver_checks
from tillhouse.quality.reconcile import (
    RECONCILED_TABLES,
    compute_source_measures,
    reconcile_measures,
)
from tillhouse.quality.suite import custom_check, run_checks
from tillhouse.session import map_concurrently, run_concurrently
from tillhouse.shop import (
    CUSTOMERS,
    ENTITIES,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    Entity,
)
from tillhouse.sources.sync import sync_full_refresh
from tillhouse.storage.lakehouse import BRONZE, GOLD, SILVER, Lakehouse

log = logging.getLogger(__name__)

RECONCILE = "reconcile"

# Stages in execution order, each mapped to the names it reports results for.
STAGES = {
    BRONZE: [entity.name for entity in ENTITIES],
    SILVER: [silver.model_name(entity.name) for entity in ENTITIES],
    GOLD: list(gold.MODEL_NAMES),
    RECONCILE: ["source_target"],
}

_SYNC_ORDER = [(ORDER_ITEMS, PAYMENTS), (ORDERS, PRODUCTS), (CUSTOMERS,)]
_REPORT_SCHEMA = "stage string, name string, rows_extracted bigint, row_count bigint, failed_checks int, status string"


@dataclass(frozen=True)
class StageResult:
    """The result of a stage for one table. A `row_count` of None means the stage was skipped."""

    stage: str
    name: str
    row_count: int | None = None
    failed_checks: tuple[str, ...] = ()
    rows_extracted: int | None = None

    @property
    def failures(self) -> int | None:
        return None if self.row_count is None else len(self.failed_checks)

    @property
    def status(self) -> str:
        if self.row_count is None:
            return "skipped"
        return "failed" if self.failed_checks else "ok"


class MedallionRun:
    """A single pipeline run over a lakehouse. Each stage reads the persisted output of the previous one.

    A stage with a failed check still completes, but all downstream stages are skipped, so bad data stays out
    of gold. A stage that raises an exception is retried. Completed steps are checkpointed under `runs/<run_id>`,
    so rerunning with the same id resumes the run, or is a no-op if it already completed. Silver and gold
    tables are published under their layer names, e.g. `gold.fact_sales`.

    full_refresh: the tables to reload in full instead of incrementally, or True for all.
    live_source: whether the source receives writes during the run. If so, child tables are extracted before
        their parents, so that no order line is loaded without its order.
    """

    def __init__(
        self,
        lakehouse: Lakehouse,
        source: Tables,
        run_id: str | None = None,
        full_refresh: bool | Collection[str] = False,
        retries: int = 1,
        live_source: bool = False,
    ):
        self.lakehouse = lakehouse
        self.source = source
        self.run_id = run_id or f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
        self.full_refresh = set(
            STAGES[BRONZE] if full_refresh is True else full_refresh or ()
        )
        if unknown := self.full_refresh.difference(STAGES[BRONZE]):
            raise ValueError(f"no such tables to refresh: {sorted(unknown)}")
        self.live_source = live_source
        self.retries = retries
        self.journal = RunJournal(lakehouse.root / "runs" / self.run_id)
        self._source_measures: dict[str, str] = {}
        self._opened: dict[str, dict[str, DataFrame]] = {
            BRONZE: {},
            SILVER: {},
            GOLD: {},
        }

    def execute(self) -> list[StageResult]:
        """Run or resume the stages. Failed checks are reported in the results; exceptions propagate after all retries."""
        steps = {
            BRONZE: self._bronze,
            SILVER: self._silver,
            GOLD: self._gold,
            RECONCILE: self._reconcile,
        }
        results: list[StageResult] = []
        failed_checks: list[str] = []
        for stage, names in STAGES.items():
            if failed_checks:
                results += [StageResult(stage, name) for name in names]
                continue
            log.info("run %s: starting %s", self.run_id, stage)
            results += self._with_retries(stage, steps[stage])
            if failed_checks := [
                check for result in results for check in result.failed_checks
            ]:
                log.warning(
                    "run %s is stopped in %s by: %s",
                    self.run_id,
                    stage,
                    ", ".join(failed_checks),
                )
        return results

    def report(
        self, results: Iterable[StageResult], with_extraction: bool = False
    ) -> DataFrame:
        """Return the stage results as a DataFrame, with failed check counts and, optionally, `rows_extracted`."""
        rows = [
            (r.stage, r.name, r.rows_extracted, r.row_count, r.failures, r.status)
            for r in results
        ]
        report_df = literal_table(self.lakehouse.spark, rows, _REPORT_SCHEMA)
        return report_df if with_extraction else report_df.drop("rows_extracted")

    def _with_retries(
        self, stage: str, step: Callable[[], list[StageResult]]
    ) -> list[StageResult]:
        for _ in range(self.retries):
            try:
                return step()
            except Exception:
                log.exception("run %s: %s crashed and is retried", self.run_id, stage)
        return step()

    def _bronze(self) -> list[StageResult]:
        started_at = datetime.fromisoformat(
            self.journal.once("started", lambda: datetime.now(UTC))
        )

        def sync_once(entity: Entity) -> StageResult:
            metrics = self.journal.once(
                f"{BRONZE}.{entity.name}", lambda: self._sync(entity, started_at)
            )
            self._source_measures.update(metrics["source_measures"])
            return StageResult(
                BRONZE,
                entity.name,
                metrics["rows"],
                rows_extracted=metrics["rows_extracted"],
            )

        sync_groups = _SYNC_ORDER if self.live_source else [ENTITIES]
        return [
            result
            for group in sync_groups
            for result in map_concurrently(self.lakehouse.spark, sync_once, group)
        ]

    def _sync(self, entity: Entity, started_at: datetime) -> dict:
        """Sync one table and immediately compute its source measures, excluding rows above all bronze high-water marks."""
        source = self.source[entity.name]
        bronze = self.lakehouse.bronze(entity)
        extracted = None
        if entity.name in self.full_refresh:
            sync_full_refresh(source, bronze, started_at)
        else:
            extracted = sync_entity(
                self.lakehouse, entity, source, started_at, find_known=False
            ).rows_extracted

        bronze_df = self._opened[BRONZE][entity.name] = self.lakehouse.scan_table(
            BRONZE, entity.name
        )
        cursors = [
            F.col(entity.key),
            *([unix_micros(entity.change_time)] if entity.change_time else []),
        ]
        row_count, *watermarks = bronze_df.agg(count("*"), *map(F.max, cursors)).first()
        is_newer = least(
            lit(row_count > 0),
            *[col > lit(value) for col, value in zip(cursors, watermarks, strict=True)],
        )
        needs_measures = entity.name in RECONCILED_TABLES
        measures = (
            dict(
                compute_source_measures(entity.name, source.where(~is_newer)).collect()
            )
            if needs_measures
            else {}
        )
        return {
            "rows": row_count,
            "rows_extracted": row_count if extracted is None else extracted,
            "source_measures": measures,
        }

    def _silver(self) -> list[StageResult]:
        models = silver_models(lambda entity: self._stored(BRONZE)[entity.name])
        return self._build_and_test(
            SILVER, models, partial(silver_checks, stack_keys=True)
        )

    def _gold(self) -> list[StageResult]:
        models = build_gold_models(
            lambda entity: self._stored(SILVER)[silver.model_name(entity.name)]
        )
        return self._build_and_test(GOLD, models, partial(gold_checks, stack_keys=True))

    def _build_and_test(
        self, layer: str, models: Tables, build_tests: Callable[[Tables], ColumnTests]
    ) -> list[StageResult]:
        def build(name: str) -> None:
            self._opened[layer][name] = self.lakehouse.materialize_table(
                models[name], layer, name
            )

        def build_once(name: str) -> None:
            self.journal.once(f"{layer}.{name}", lambda: build(name))

        map_concurrently(self.lakehouse.spark, build_once, models)
        tables = self._stored(layer)
        (test_results, row_counts), _ = run_concurrently(
            self.lakehouse.spark,
            lambda: self._test_and_count(layer, tables, build_tests),
            lambda: self.lakehouse.publish(layer, tables=tables),
        )
        errors = [result for result in test_results if result["should_error"]]
        return [
            StageResult(
                layer,
                name,
                row_counts[name],
                tuple(error["name"] for error in errors if error["model"] == name),
            )
            for name in models
        ]

    def _test_and_count(
        self, layer: str, tables: Tables, build_tests: Callable[[Tables], ColumnTests]
    ) -> tuple[list[dict], dict[str, int]]:
        """Return the test results and row counts. Each table is counted in the same scan as its not-null tests."""
        count_checks = [
            custom_check(name, table, warn_if=None, error_if=None)
            for name, table in tables.items()
        ]
        get_results = cache(
            lambda: _collect_records(run_checks([*build_tests(tables), *count_checks]))
        )
        test_results = self.journal.once(
            f"{layer}.tests",
            lambda: [r for r in get_results() if r["name"] not in tables],
        )
        row_counts = self.journal.once(
            f"{layer}.rows",
            lambda: {
                r["name"]: r["failures"] for r in get_results() if r["name"] in tables
            },
        )
        return test_results, row_counts

    def _reconcile(self) -> list[StageResult]:
        raw_measures = literal_table(
            self.lakehouse.spark,
            self._source_measures.items(),
            "measure string, value string",
        )
        source_measures = raw_measures.withColumn(
            "value", F.col("value").cast(MONEY_TOTAL_TYPE)
        )
        star = StoredStar(self.lakehouse)
        measures = self.journal.once(
            RECONCILE,
            lambda: _collect_records(reconcile_measures(source_measures, star)),
        )
        mismatches = tuple(
            measure["measure"] for measure in measures if not measure["ok"]
        )
        return [
            StageResult(RECONCILE, name, len(measures), mismatches)
            for name in STAGES[RECONCILE]
        ]

    def _stored(self, layer: str) -> dict[str, DataFrame]:
        """Return a layer's tables, opening each only once. Call only after this run has finished writing them."""
        tables = self._opened[layer]
        tables.update(
            self.lakehouse.scan_layer(
                layer, [name for name in STAGES[layer] if name not in tables]
            )
        )
        return tables


def _collect_records(df: DataFrame) -> list[dict]:
    """Collect results to the driver as dicts. The input has one row per declared test or measure."""
    return [row.asDict() for row in df.collect()]
