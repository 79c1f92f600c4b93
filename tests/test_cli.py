from pathlib import Path

import pytest

from tests.support import to_multiset, create_bigint_df, rows
from tillhouse.cli import main
from tillhouse.jobs.catalogue import get_all_jobs
from tillhouse.sources.folder import read_source
from tillhouse.storage.lakehouse import GOLD

SUITE_TEMPLATE = """
[[check]]
name = "positive"
table = "gold.facts"
bad_rows = "n <= 0"
error_if = "> {tolerated}"
"""


def test_every_job_is_listed_with_a_description(capsys):
    assert main(["list"]) == 0
    listed_jobs = dict(
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    )
    assert listed_jobs.keys() == get_all_jobs().keys()


def test_every_job_is_documented():
    jobs_doc = (Path(__file__).parents[1] / "docs/jobs.md").read_text()
    assert [name for name in get_all_jobs() if f"| `{name}`" not in jobs_doc] == []


def test_job_accepts_parameters_and_writes_full_result(spark, small_data, tmp_path):
    date_range_args = ["--set", "start=2024-01-01", "--set", "end=2024-01-11"]
    assert (
        main(
            [
                "run",
                "date_spine_hourly",
                small_data,
                *date_range_args,
                "--output",
                str(tmp_path / "hours"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "hours")).count() == 240


@pytest.mark.parametrize(
    "arguments",
    [["no_such_job", "d"], ["stream_upsert", "d"], ["dim_date", "d", "--set", "x=1"]],
)
def test_invalid_arguments_exit_with_usage_error(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(["run", *arguments])


def test_nightly_run_reads_jdbc_source(spark, small_data, database, lakehouse):
    source_tables = read_source(spark, small_data)
    for name, df in source_tables.items():
        df.toDF(*map(str.upper, df.columns)).write.jdbc(database, name)
    assert main(["nightly", database, str(lakehouse.root)]) == 0
    assert (
        lakehouse.scan_table(GOLD, "fact_sales").count()
        == source_tables["order_items"].count()
    )


def test_aborted_nightly_run_exits_with_code_1(spark, odd_data, lakehouse, capsys):
    assert main(["nightly", odd_data, str(lakehouse.root), "--full-refresh"]) == 1
    assert "skipped" in capsys.readouterr().out


@pytest.mark.parametrize(("tolerated", "status"), [(0, 1), (1, 0)])
def test_only_errors_fail_a_suite(spark, lakehouse, tmp_path, tolerated, status):
    lakehouse.materialize_table(create_bigint_df(spark, 0, 1), GOLD, "facts")
    (tmp_path / "suite.toml").write_text(SUITE_TEMPLATE.format(tolerated=tolerated))
    options = ["--root", str(lakehouse.root), "--findings", str(tmp_path / "found")]
    assert (
        main(["check", str(tmp_path / "suite.toml"), str(tmp_path), *options]) == status
    )
    assert rows(spark.read.parquet(str(tmp_path / "found"))) == to_multiset(
        ("positive", '{"n":0}')
    )
