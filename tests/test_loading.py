"""Tests for input ingestion and the export of stored runs."""

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from cohortcast import Inputs
from cohortcast.jobs import loading
from cohortcast.jobs.export import export_runs
from cohortcast.sources.csv_files import write_csv
from cohortcast.sources.schemas import SchemaMismatch
from tests.comparison import assert_same_rows, collect_sorted_rows

CSV_HEADER = "row_id,base_population_id,region_id,age,r,sex,gq_type,mildep,persons,households,not_mil,note"


def test_deduplication_keeps_latest_record_per_non_null_key(spark, tables):
    tables.cell(1, mildep=None)
    tables.cell(2)
    tables.cell(3, age=31)
    tables.rows["base_population"].append(tables.cell(None, age=31))
    tables.cell(5, age=None)
    tables.cell(6, gq_type="HHP ")
    tables.rows["base_population"].reverse()
    cells = Inputs.from_folder(spark, tables.write()).base_cells()
    assert collect_sorted_rows(cells, "age", "gq_type", "persons") == [
        (30, "HHP", 2),
        (30, "HHP ", 6),
        (31, "HHP", None),
    ]


def test_stored_cells_support_predicate_pushdown_and_column_pruning(
    spark, small_folder, capsys
):
    cells = Inputs.from_folder(spark, small_folder).stored_cells()
    cells.where("run_id = 3").select("persons").explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(run_id,3)" in plan
    assert "partial_max_by" in plan
    assert "households" not in plan


def test_jdbc_read_is_partitioned_and_uses_declared_schema(spark, tables, monkeypatch):
    tables.cell(5, row_id=1)
    tables.cell(6, row_id=2_500_000)
    source_df = Inputs.from_folder(spark, tables.write()).raw("base_population")
    source_df.withColumn("age", F.col("age").cast("short")).createOrReplaceTempView(
        "base_population"
    )
    jdbc_calls = []

    def fake_jdbc(_reader, _url, table, *partitioning, properties):
        """Record the call and read from a temp view, so the test needs no database."""
        jdbc_calls.append((partitioning, properties))
        return spark.sql(f"SELECT * FROM {table}")

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    inputs = Inputs.from_database(spark, "jdbc:none", {"fetchsize": "500"})
    assert_same_rows(inputs.checked("base_population"), source_df)
    assert jdbc_calls[-1] == (("row_id", 1, 2_500_000, 3), {"fetchsize": "500"})


def test_csv_round_trip_preserves_special_characters(spark, tables, store, tmp_path):
    # Synthetic notes that cover CSV parsing edge cases.
    notes = [
        None,
        "",
        " ",
        "  both ends\t",
        'a "quote", too',
        '"',
        '""',
        "back\\",
        '\\"',
        "\\N",
        "null",
        "n/a",
        "#1",
    ]
    notes += [
        "two\nlines",
        "two\r\nlines",
        "\r",
        "ends\n",
        "Ünïcödé 数 🙂",
        "﻿",
        "nul\0l",
        CSV_HEADER,
        "long " * 9000,
    ]
    for note in notes:
        tables.cell(-5, note=note, r=note and note[:20], households=2**62)
    source_df = (
        Inputs.from_folder(spark, tables.write())
        .raw("base_population")
        .drop("loaded_at")
    )
    write_csv(source_df, str(tmp_path / "csv"))

    assert_same_rows(
        loading.load_population_csv(store, str(tmp_path / "csv")), source_df
    )
    assert store.read("malformed_records").isEmpty()


def test_malformed_records_are_quarantined_with_raw_text(store, tmp_path):
    # These records are corrupted on purpose.
    malformed = [
        "2,1,1,30,H,F,HHP,N,n/a,1,1,x",
        "3,1,1,30,H,F,HHP,N,2.5,1,1,x",
        "4,1,1,30,H,F,HHP,N,,1,1,x",
        "5,1",
    ]
    csv_path = tmp_path / "population.csv"
    csv_path.write_bytes(
        "\r\n".join([CSV_HEADER, "1,1,1,30,H,F,HHP,N,12,,,", *malformed, ""]).encode()
    )

    assert collect_sorted_rows(
        loading.load_population_csv(store, str(csv_path), "\r\n"), "row_id", "persons"
    ) == [(1, 12)]
    assert collect_sorted_rows(store.read("malformed_records"), "raw_text") == [
        (record,) for record in malformed
    ]


def test_validation_splits_base_population_into_clean_and_rejected_rows(
    spark, tables, store
):
    tables.cell(5)
    tables.rows["base_population"].append(tables.cell(6, mildep=None))
    tables.cell(5, sex=None)
    tables.cell(5, sex="f", age=999)
    tables.cell(5, age=102)
    tables.cell(5, age=31, households=6)
    loading.validate_base_population(Inputs.from_folder(spark, tables.write()), store)

    assert collect_sorted_rows(
        store.read("clean_base_population"), "row_id", "mildep", "copies"
    ) == [(2, "N", 2)]
    rejected = [
        (1, "superseded"),
        (3, "null_key"),
        (4, "bad_code"),
        (5, "bad_age"),
        (6, "bad_count"),
    ]
    assert (
        collect_sorted_rows(store.read("rejected_base_population"), "row_id", "status")
        == rejected
    )


def test_schema_validation_reports_mismatched_columns(spark, tables, store):
    inputs = Inputs.from_folder(spark, tables.write())
    invalid_df = inputs.raw("cohort_rates").withColumn("rate", F.lit("5%")).drop("sex")
    with pytest.raises(
        SchemaMismatch,
        match="sex should be string but is missing; rate should be double",
    ):
        loading.validate_rates(inputs.with_tables({"cohort_rates": invalid_df}), store)


def test_rate_merge_is_idempotent_and_order_independent(spark, tables, store):
    tables.rate("DEATH", 0.1)
    tables.rate("DEATH", 0.2, age=31)
    tables.rate("DEATH", None)
    tables.rate("DEATH", 0.4, age=None)
    updates_df = Inputs.from_folder(spark, tables.write()).raw("cohort_rates")
    for batch_filter in ("row_id > 2", "row_id <= 2", "row_id > 2"):
        loading.merge_rate_load(store, updates_df.where(batch_filter))

    assert collect_sorted_rows(
        store.read("current_rates"), "age", "rate", "row_id"
    ) == [(30, None, 3), (31, 0.2, 2)]
    assert collect_sorted_rows(store.read("keyless_rates"), "row_id") == [(4,)]


def test_reexport_overwrites_only_selected_run_and_year(spark, tables, store):
    for persons, filters in [(10, {}), (20, {"run_ids": [2], "years": [2012]})]:
        for run_id, yr in [(1, 2012), (2, 2011), (2, 2012)]:
            tables.add("run_population", run_id=run_id, yr=yr, persons=persons)
            tables.add("run_flows", run_id=run_id, yr=yr, deaths=persons)
        export_runs(Inputs.from_folder(spark, tables.write()), store, **filters)

    expected = [(1, 2012, 10), (2, 2011, 10), (2, 2012, 20)]
    assert (
        collect_sorted_rows(store.read("population"), "run_id", "yr", "persons")
        == expected
    )
    assert (
        collect_sorted_rows(store.read("dead_pop"), "run_id", "yr", "deaths")
        == expected
    )
    assert collect_sorted_rows(
        store.read("population", run_id=2, yr=2012), "persons"
    ) == [(20,)]


def test_rate_merge_prunes_partitions_of_unrelated_versions(
    spark, tables, store, tmp_path
):
    tables.rate("DEATH", 0.1, 5000)
    tables.rate("DEATH", 0.2)
    updates_df = Inputs.from_folder(spark, tables.write()).raw("cohort_rates")
    loading.merge_rate_load(store, updates_df)
    (unrelated_file,) = tmp_path.glob("results/current_rates/**/block=4/*.parquet")
    unrelated_file.write_text("corrupted on purpose")
    loading.merge_rate_load(store, updates_df.where("rate_version = 1"))
    assert collect_sorted_rows(store.read("current_rates", rate_version=1), "rate") == [
        (0.2,)
    ]
