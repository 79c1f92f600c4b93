"""Command-line interface. Commands exit with status 1 on data quality failures so a scheduler can alert on them."""

import argparse
import inspect
import logging
import tomllib
from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame

from tillhouse.jobs.catalogue import JOB_MODULES, get_all_jobs, discover_jobs
from tillhouse.plans.medallion import STAGES, MedallionRun
from tillhouse.quality.declared import parse_checks
from tillhouse.quality.suite import collect_failing_rows, run_checks
from tillhouse.session import build_session
from tillhouse.sources.folder import read_source, read_table
from tillhouse.sources.jdbc import read_database
from tillhouse.storage.keyed import ROWS_PER_RANGE
from tillhouse.storage.lakehouse import BRONZE, Lakehouse
from tillhouse.storage.scratch import materialize

PREVIEW_ROWS = 60


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    arguments = _build_parser().parse_args(argv)
    return arguments.command(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="A shop's data layers, tests and reports."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list)

    run = subparsers.add_parser("run", help="run one job")
    run.add_argument("job", choices=get_all_jobs(), metavar="job")
    run.add_argument("data_dir", help="the folder of input tables")
    run.add_argument("--root", help="the lakehouse that the job reads and writes")
    run.add_argument(
        "--set",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job parameter",
    )
    run.add_argument(
        "--output", help="a new folder for the whole result, in place of a preview"
    )
    run.set_defaults(command=partial(_run, run))

    nightly = subparsers.add_parser(
        "nightly", help="sync bronze, rebuild and test silver and gold, and reconcile"
    )
    nightly.add_argument(
        "source",
        help="a folder of src_* tables, or the JDBC address of the shop's database",
    )
    nightly.add_argument("root", help="the lakehouse")
    nightly.add_argument(
        "--run-id", help="a name for this run; give the same again to resume it"
    )
    refresh_help = "reload these bronze tables whole, or all if none is named"
    nightly.add_argument(
        "--full-refresh",
        nargs="*",
        choices=STAGES[BRONZE],
        metavar="TABLE",
        help=refresh_help,
    )
    nightly.add_argument(
        "--rows-per-range",
        type=int,
        default=ROWS_PER_RANGE,
        help="the unit that a sync rewrites",
    )
    nightly.add_argument(
        "--jdbc-properties",
        type=Path,
        help="a TOML file with the database's user and password",
    )
    nightly.set_defaults(command=_nightly)

    check = subparsers.add_parser(
        "check", help="run a suite of checks declared in TOML"
    )
    check.add_argument("suite", type=Path)
    check.add_argument(
        "data_dir", help="the folder of the tables that the suite names plainly"
    )
    check.add_argument(
        "--root", help="the lakehouse of the tables that it names like gold.fact_sales"
    )
    check.add_argument("--findings", help="a new folder for the bad rows")
    check.set_defaults(command=_check)
    return parser


def _list(_: argparse.Namespace) -> int:
    lines = []
    for module in JOB_MODULES:
        lines.append(module.__name__)
        lines += [
            f"  {name:30}{inspect.getdoc(job).splitlines()[0]}"
            for name, job in discover_jobs(module).items()
        ]
    print("\n".join(lines))
    return 0


def _run(parser: argparse.ArgumentParser, arguments: argparse.Namespace) -> int:
    job = get_all_jobs()[arguments.job]
    parameters = dict(arguments.set) | (
        {"root": arguments.root} if arguments.root else {}
    )
    try:
        inspect.signature(job).bind(None, arguments.data_dir, **parameters)
    except TypeError as exc:
        parser.error(f"{arguments.job}: {exc}")
    _write_or_show(
        job(build_session(arguments.master), arguments.data_dir, **parameters),
        arguments.output,
    )
    return 0


def _nightly(arguments: argparse.Namespace) -> int:
    spark = build_session(arguments.master)
    if is_jdbc := arguments.source.startswith("jdbc:"):
        properties = (
            tomllib.loads(arguments.jdbc_properties.read_text())
            if arguments.jdbc_properties
            else {}
        )
        source = read_database(
            spark,
            arguments.source,
            {name: str(value) for name, value in properties.items()},
        )
    else:
        source = read_source(spark, arguments.source)
    lakehouse = Lakehouse(spark, arguments.root, arguments.rows_per_range)
    full_refresh = arguments.full_refresh or arguments.full_refresh is not None
    run = MedallionRun(
        lakehouse, source, arguments.run_id, full_refresh, live_source=is_jdbc
    )
    results = run.execute()
    _write_or_show(run.report(results, with_extraction=True))
    return int(any(result.failed_checks for result in results))


def _check(arguments: argparse.Namespace) -> int:
    spark = build_session(arguments.master)

    def load_table(name: str) -> DataFrame:
        if arguments.root and "." in name:
            return Lakehouse(spark, arguments.root).scan_table(*name.split(".", 1))
        return read_table(spark, arguments.data_dir, name)

    checks = parse_checks(arguments.suite.read_text(), load_table)
    results = materialize(run_checks(checks))
    results.orderBy("name").show(len(checks), truncate=False)
    if arguments.findings:
        _write_or_show(collect_failing_rows(checks), arguments.findings)
    return int(not results.where("should_error").isEmpty())


def _write_or_show(df: DataFrame, output_dir: str | None = None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show(PREVIEW_ROWS, truncate=60)


def _setting(text: str) -> tuple[str, Any]:
    """Parse `NAME=VALUE`, where the value is an integer or an ISO timestamp (UTC if no time zone is given)."""
    name, _, value = text.partition("=")
    if value.isdigit():
        return name, int(value)
    timestamp = datetime.fromisoformat(value)
    return name, timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
