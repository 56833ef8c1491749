"""Tests for the streaming jobs with late, duplicate and out-of-order updates, and for failure recovery."""

from datetime import timedelta
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from cohortcast.sources.saved_table import SavedTable
from cohortcast.streaming import feeds, rates, runs
from tests.comparison import collect_sorted_rows
from tests.tables import timestamp_at_minute, write_rows


@pytest.fixture
def deliver(store, tmp_path):
    """Return a function that writes one input file per feed and runs the job until all input is processed."""
    input_dir = tmp_path / "inbox"
    file_counter = count()

    def write_and_run(job, **rows_by_feed):
        for table, rows in rows_by_feed.items():
            write_rows(table, rows, input_dir / table / f"{next(file_counter)}.parquet")
        feeds.start(job, list(rows_by_feed), str(input_dir), store).awaitTermination()

    return write_and_run


def test_stale_update_does_not_overwrite_newer_record(deliver, tables, store):
    old = tables.add("migration_rates", din=0.1)
    new = tables.add("migration_rates", din=None)
    null_key_row = tables.add("migration_rates", race=None)
    for rows in ([new, null_key_row], [old, null_key_row, null_key_row]):
        deliver(rates.keep_migration_rates, migration_rates=rows)
        assert collect_sorted_rows(
            store.read("current_migration_rates"), "row_id", "din"
        ) == [(2, None)]
        assert collect_sorted_rows(store.read("keyless_migration_rates"), "row_id") == [
            (3,)
        ]


def test_late_update_retracts_alert(deliver, tables, store):
    first, middle, last = (tables.rate("DEATH", rate) for rate in (0.100, 0.108, 0.116))
    deliver(rates.keep_rate_alerts, cohort_rates=[last, first, last])
    assert collect_sorted_rows(
        store.read("rate_alerts"), "row_id", "old_rate", "new_rate"
    ) == [(3, 0.100, 0.116)]
    deliver(rates.keep_rate_alerts, cohort_rates=[middle])
    assert store.read("rate_alerts").isEmpty()


def test_late_row_merges_two_sessions(deliver, tables, store):
    times = [
        timestamp_at_minute(29),
        timestamp_at_minute(59),
        timestamp_at_minute(89) + timedelta(microseconds=1),
        timestamp_at_minute(75),
    ]
    *on_time_rows, late_row = (
        tables.add("run_population", loaded_at=time) for time in times
    )
    deliver(runs.keep_export_sessions, run_population=on_time_rows)
    assert collect_sorted_rows(store.read("export_sessions"), "row_count") == [
        (1,),
        (2,),
    ]
    deliver(runs.keep_export_sessions, run_population=[late_row, *on_time_rows])
    assert collect_sorted_rows(store.read("export_sessions"), "row_count") == [(4,)]


def test_flow_rates_handle_late_and_updated_population_rows(
    deliver, tables, store, monkeypatch
):
    monkeypatch.setattr(feeds, "MOST_LOADS", 1)
    flow = tables.add("run_flows", yr=2012, deaths=5, mig_dout=10, mig_fout=None)
    deliver(runs.keep_flow_rates, run_population=[], run_flows=[flow])
    assert store.read("flow_rates").isEmpty()
    for persons, expected in [(100, (100, 0.05, 0.1)), (0, (0, None, None))]:
        deliver(
            runs.keep_flow_rates,
            run_population=[tables.add("run_population", persons=persons)],
            run_flows=[],
        )
        assert collect_sorted_rows(
            store.read("flow_rates"), "exposure", "death_rate", "leaving_rate"
        ) == [expected]


@pytest.mark.parametrize(
    ("job", "table", "count_column"),
    [
        (runs.keep_run_totals, "run_totals", "cells"),
        (runs.keep_export_progress, "export_progress", "row_count"),
    ],
)
def test_batch_retry_after_partial_failure_is_idempotent(
    deliver, tables, store, monkeypatch, job, table, count_column
):
    def fail(*_args, **_kwargs):
        raise OSError("executor lost")

    row_ids = [-1, 0, 63, 64, 2**62]
    *rows, last_row = (
        tables.add("run_population", row_id=row_id, age=age)
        for age, row_id in enumerate(row_ids)
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="executor lost"
    ):
        patch.setattr(SavedTable, "replace", fail)
        deliver(job, run_population=rows)
    deliver(job, run_population=[last_row, rows[0]])
    assert collect_sorted_rows(store.read(table), count_column) == [(len(row_ids),)]


def test_batch_and_compaction_prune_unaffected_partitions(
    deliver, tables, store, monkeypatch
):
    monkeypatch.setattr(feeds, "MOST_LOADS", 1)
    for persons in (1, 2):
        deliver(
            runs.keep_run_totals,
            run_population=[tables.add("run_population", run_id=5000, persons=persons)],
        )
    for file in Path(store.folder).glob("cell_edits/**/block=4/*.parquet"):
        file.write_text("corrupted on purpose")
    for persons in (3, 4):
        deliver(
            runs.keep_run_totals,
            run_population=[tables.add("run_population", persons=persons)] * 3,
        )
    assert collect_sorted_rows(store.read("run_totals"), "run_id", "persons") == [
        (1, 4),
        (5000, 2),
    ]
    assert collect_sorted_rows(store.read("cell_edits", run_id=1), "persons") == [(4,)]


def test_stateful_batch_writes_one_file_per_small_partition(deliver, tables, store):
    rows = [
        tables.add("run_population", run_id=base_id + offset)
        for base_id in (0, 5000)
        for offset in range(20)
    ]
    deliver(runs.keep_export_sessions, run_population=rows)
    files = Path(store.folder).glob("slot_deliveries/rows/**/*.parquet")
    assert sorted(file.parent.name for file in files) == ["block=0", "block=4"]
    assert (
        collect_sorted_rows(store.read("export_sessions"), "row_count") == [(1,)] * 40
    )
