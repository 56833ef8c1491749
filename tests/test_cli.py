"""Tests for the command-line interface."""

import csv
from collections.abc import Callable

import pytest

from cohortcast.cli import main
from tests.comparison import collect_sorted_rows
from tests.tables import DECEMBER_TIMESTAMP, write_rows


@pytest.fixture
def run(tables, store) -> Callable[[str], None]:
    """Return a function that runs a CLI command on inputs with one scenario, one cell and one stored run."""
    tables.add("dem_scenarios", end_yr=2012)
    tables.add("econ_scenarios")
    tables.add("model_runs")
    tables.add("run_population", persons=70)
    tables.cell(100, not_mil=100)
    tables.rate("DEATH", 0.1)
    tables.rate("DEATH", 0.5, yr=2012, age=31, loaded_at=DECEMBER_TIMESTAMP)
    return lambda command: main(
        [*command.split(), "--inputs", tables.write(), "--results", store.folder]
    )


@pytest.mark.parametrize(
    ("command", "table", "columns", "expected"),
    [
        (
            "combined --dem-id 1 --econ-id 1 --start-yr 2012",
            "emp_summary",
            "run_id yr",
            [(2, 2011), (2, 2012)],
        ),
        ("legacy", "summary", "run_id yr", [(2, 2011), (2, 2012)]),
        (
            "economic --latest --model income",
            "non_wage_income",
            "run_id yr",
            [(1, 2011)],
        ),
        (
            "resume",
            "scenario_population",
            "yr persons",
            [(2010, 100), (2011, 90), (2012, 45)],
        ),
        ("export --run-id 1 --yr 2011", "population", "run_id persons", [(1, 70)]),
        ("validate", "clean_base_population", "persons", [(100,)]),
        ("merge-rates", "current_rates", "rate", [(0.1,), (0.5,)]),
    ],
)
def test_job_writes_output_tables(run, store, command, table, columns, expected):
    run(command)
    assert collect_sorted_rows(store.read(table), *columns.split()) == expected


def test_query_reports_on_new_run(spark, run, store, tmp_path):
    run("demographic --dem-id 1 --end-yr 2011")
    run(
        f"query report_population_trend --runs-from {store.folder} --parquet {tmp_path / 'trend'}"
    )
    trend_df = spark.read.parquet(str(tmp_path / "trend"))
    assert collect_sorted_rows(trend_df, "run_id", "yr", "population", "deaths") == [
        (2, 2011, 90, 10)
    ]


def test_economic_job_uses_latest_demographic_run(run, tables, store):
    tables.cell(0, not_mil=0, age=31)
    tables.econ_rate("lfpr", 0.5, age_cat="30_34")
    run("demographic --econ-id 1")
    run("economic --latest")
    run("combined --dem-id 1 --econ-id 1")
    separate_df, combined_df = (
        store.read("emp_summary", run_id=run_id).drop("run_id") for run_id in (2, 3)
    )
    assert collect_sorted_rows(separate_df) == collect_sorted_rows(combined_df)
    assert collect_sorted_rows(separate_df, "yr", "labor_force") == [
        (2010, None),
        (2011, 45),
        (2012, None),
    ]


def test_forecast_reads_repaired_rates(run, tables, store):
    tables.rate("DEATH", 10.0)
    tables.rate("DEATH", 0.2, yr=2012)
    run("repair-rates")
    run(f"refresh --rates-from {store.folder}")
    assert collect_sorted_rows(store.read("final_population"), "persons") == [(40,)]


def test_forecast_is_saved_refreshed_and_compacted(run, tables, store):
    run("refresh")
    tables.cell(200, loaded_at=DECEMBER_TIMESTAMP)
    run("refresh --since 2017-12-01")
    main(["compact", "final_population", "--results", store.folder])
    assert collect_sorted_rows(store.read("final_population"), "persons") == [(90,)]


def test_stream_processes_pending_inbox_files(run, tables, store, tmp_path):
    write_rows(
        "cohort_rates",
        tables.rows["cohort_rates"],
        tmp_path / "inbox" / "cohort_rates" / "edits.parquet",
    )
    run(f"stream scenario_impact --inbox {tmp_path / 'inbox'}")
    assert collect_sorted_rows(store.read("scenario_impact"), "first_yr", "edits") == [
        (2011, 1),
        (2012, 1),
    ]


def test_population_files_are_loaded(store, tmp_path):
    csv_path = tmp_path / "population.csv"
    csv_path.write_text(
        ",".join(store.table("loaded_base_population").types)
        + "\n1,1,1,30,H,F,HHP,N,12,,,\n"
    )
    main(["load-csv", str(csv_path), "--results", store.folder])
    assert collect_sorted_rows(store.read("loaded_base_population"), "persons") == [
        (12,)
    ]


def test_list_prints_queries_with_descriptions(capsys):
    main(["list"])
    assert (
        "life_table: Life tables of every death rate version" in capsys.readouterr().out
    )
