"""Tests for SavedTable and the shared working directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cohortcast.session import apply_defaults
from cohortcast.sources.saved_table import SavedTable
from cohortcast.sources.workspace import (
    clearing_up,
    materialize,
    get_shared_root,
    create_work_folder,
)
from tests.comparison import collect_sorted_rows

SCHEMA = "run_id bigint, yr int, persons bigint"
INITIAL_ROWS = [(1, 2011, 10), (1, 2012, 11), (5000, 2011, 20)]


@pytest.fixture
def table(spark, tmp_path):
    saved_table = SavedTable(
        spark, str(tmp_path / "table"), SCHEMA, cluster_by="run_id", partition_by=["yr"]
    )
    saved_table.append(spark.createDataFrame(INITIAL_ROWS, SCHEMA))
    return saved_table


def test_unwritten_table_reads_as_empty(store):
    df = store.read("finished_years")
    assert df.dtypes == [("dem_id", "bigint"), ("yr", "int")]
    assert df.isEmpty()


def test_replace_supports_different_key_columns(spark, table):
    table.replace(spark.createDataFrame([(1, 2012, 12)], SCHEMA), ["run_id", "yr"])
    assert collect_sorted_rows(table.read()) == [
        (1, 2011, 10),
        (1, 2012, 12),
        (5000, 2011, 20),
    ]
    table.replace(spark.createDataFrame([(1, 2013, 13)], SCHEMA), ["run_id"])
    assert collect_sorted_rows(table.read()) == [(1, 2013, 13), (5000, 2011, 20)]


def test_replace_deletes_in_scope_keys_without_new_rows(spark, table):
    table.replace(
        spark.createDataFrame([], SCHEMA),
        ["run_id"],
        scope=spark.createDataFrame([(1,)], "run_id int"),
    )
    assert collect_sorted_rows(table.read()) == [(5000, 2011, 20)]


@pytest.mark.parametrize("failing", ["rows", "scope"])
def test_failed_write_leaves_table_unchanged(spark, table, failing):
    updates_df = spark.createDataFrame([(1, 2011, 99)], SCHEMA)
    kwargs = {"rows": updates_df, "scope": updates_df} | {
        failing: updates_df.where(F.raise_error("disk full").isNull())
    }
    with pytest.raises(Exception, match="disk full"):
        table.replace(by=["run_id"], **kwargs)
    assert collect_sorted_rows(table.read()) == INITIAL_ROWS

    table.replace(updates_df, ["run_id"])
    assert collect_sorted_rows(table.read()) == [(1, 2011, 99), (5000, 2011, 20)]


def test_reads_have_snapshot_isolation(spark, table):
    snapshot_df = table.read()
    table.overwrite(spark.createDataFrame([(2, 2020, 1)], SCHEMA))
    assert collect_sorted_rows(snapshot_df) == INITIAL_ROWS
    assert collect_sorted_rows(table.read()) == [(2, 2020, 1)]


def test_read_by_run_and_year_prunes_other_partitions(spark, table):
    for file in Path(table.path).rglob("*.parquet"):
        if "yr=2011/block=0" not in str(file):
            file.write_text("corrupted on purpose")
    assert collect_sorted_rows(table.read(run_id=[1], yr=[2011])) == [(1, 2011, 10)]
    keys = spark.createDataFrame([(1, 2011)], "run_id bigint, yr int")
    assert collect_sorted_rows(table.read_matching(keys)) == [(1, 2011, 10)]


def test_compact_rewrites_current_rows_into_one_load(spark, table):
    table.replace(spark.createDataFrame([(1, 2013, 13)], SCHEMA), ["run_id"])
    table.compact()
    assert collect_sorted_rows(table.read()) == [(1, 2013, 13), (5000, 2011, 20)]
    assert all("/rows/load=3/" in file for file in table.read().inputFiles())


def test_read_matching_pushes_down_key_filters(spark, table, capsys):
    for keys, pushed_filter in [
        (spark.range(7, 8), "EqualTo(run_id,7)"),
        (spark.range(100), "LessThanOrEqual(run_id,99)"),
    ]:
        table.read_matching(keys.toDF("run_id")).explain("formatted")
        assert pushed_filter in capsys.readouterr().out


def test_merge_recent_preserves_rows_without_rewriting_older_files(spark, table):
    def replace_and_merge(run_id: int, persons: int | None) -> None:
        updates_df = spark.createDataFrame([(run_id, 2011, persons)], SCHEMA)
        table.replace(updates_df.dropna(), ["run_id"], scope=updates_df)
        table.merge_recent(most_loads=1)

    replace_and_merge(2, 7)
    older_files = sorted(Path(table.path).rglob("block=4/*.parquet"))
    replace_and_merge(2, 8)
    replace_and_merge(1, None)
    assert collect_sorted_rows(table.read()) == [(2, 2011, 8), (5000, 2011, 20)]
    assert sorted(Path(table.path).rglob("block=4/*.parquet")) == older_files
    assert len({file.split("load=")[1][0] for file in table.read().inputFiles()}) == 2

    replace_and_merge(3, 1)
    replace_and_merge(3, 2)
    assert collect_sorted_rows(table.read()) == [
        (2, 2011, 8),
        (3, 2011, 2),
        (5000, 2011, 20),
    ]
    assert len({file.split("load=")[1][0] for file in table.read().inputFiles()}) == 1


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cleanup_removes_only_folders_created_within_context(spark):
    before = create_work_folder(spark, "before")
    with pytest.raises(OSError, match="stopped"), clearing_up():
        within = create_work_folder(spark, "within")
        raise OSError("stopped")
    after = create_work_folder(spark, "after")
    assert [Path(folder).exists() for folder in (before, within, after)] == [
        True,
        False,
        True,
    ]


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_apply_defaults_skips_partition_sizing_on_cluster():
    settings = {}
    conf = SimpleNamespace(get=settings.get, set=settings.__setitem__)
    apply_defaults(
        SimpleNamespace(
            conf=conf, sparkContext=SimpleNamespace(master="yarn", defaultParallelism=9)
        )
    )
    assert settings and not any(
        "Bytes" in name or "partitions" in name for name in settings
    )


def test_apply_defaults_preserves_user_settings(spark):
    apply_defaults(spark)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
