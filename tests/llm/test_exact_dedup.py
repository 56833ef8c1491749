"""Tests for exact deduplication and its digest index."""

import hashlib

import pyarrow.parquet as pq
import pytest

from cohortcast.llm.exact_dedup import DigestIndex, deduplicate
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import documents

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


@pytest.fixture
def index(spark, tmp_path) -> DigestIndex:
    return DigestIndex(spark, str(tmp_path / "it's an index"), buckets=4)


@pytest.mark.parametrize("commits", [1, 3])
def test_normalization_only_collapses_ascii_whitespace(spark, index, commits):
    texts = [
        "a b",
        "a \t\r\n b",
        "a\x0bb",
        "A b",
        " a b",
        "a\xa0b",
        None,
        "",
        " ",
        "\n\n",
        "x " * 10**6,
        "x\n" * 10**6,
    ]
    results = deduplicate(documents(spark, texts), index, commits)
    assert [
        keep_id for _, keep_id in collect_sorted_rows(results, "doc_id", "keep_id")
    ] == [0, 0, 0, 3, 4, 5, 6, 6, 8, 8, 10, 10]
    assert collect_sorted_rows(results.where("doc_id = 1")) == [
        (1, 0, 3, False, hashlib.sha256(b"a b").hexdigest())
    ]


def test_index_persists_across_sessions_and_reprocessing_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "index")
    deduplicate(
        documents(spark, [(5, "old"), (6, "older")]),
        DigestIndex(spark, path, buckets=4),
    )
    for table in spark.catalog.listTables(pattern="digest_index_*"):
        spark.sql(f"DROP TABLE {table.name}")
    reopened_index = DigestIndex(spark, path, buckets=7)
    for _ in range(2):
        results = deduplicate(
            documents(spark, [(1, "old"), (9, "new"), (8, "new")]), reopened_index
        )
        assert collect_sorted_rows(results, *RESULT_COLUMNS) == [
            (1, 5, 1, False),
            (8, 8, 2, True),
            (9, 8, 2, False),
        ]
    assert (
        reopened_index.buckets,
        collect_sorted_rows(reopened_index.entries(), "keep_id"),
    ) == (4, [(5,), (6,), (8,)])


def test_index_is_sorted_and_not_shuffled_in_sort_merge_join(spark, index, tmp_path):
    deduplicate(documents(spark, [str(number) for number in range(200)]), index)
    digests_per_file = [
        pq.read_table(path)["digest"].to_pylist()
        for path in tmp_path.rglob("*.parquet")
    ]
    assert len(digests_per_file) == 4 and all(
        digests == sorted(digests) for digests in digests_per_file
    )
    unseen = index.unseen(spark.range(9).selectExpr("binary(string(id)) AS digest"))
    plan = unseen._jdf.queryExecution().executedPlan().toString()
    assert (
        "SortMergeJoin" in plan
        and "LeftAnti" in plan
        and "Bucketed: true" in plan
        and plan.count("Exchange") == 1
    )


def test_handles_null_ids_duplicate_rows_and_column_name_collisions(spark, index):
    rows = [(None, "a", 0), (3, "a", 0), (3, "a", 0), (None, "b", 0), (3, "c", 0)]
    assert collect_sorted_rows(
        deduplicate(documents(spark, rows, "digest int"), index, commits=2),
        *RESULT_COLUMNS,
    ) == [
        (None, None, 1, True),
        (None, 3, 3, False),
        (3, 3, 1, True),
        *[(3, 3, 3, True)] * 2,
    ]


def test_empty_input_leaves_index_empty(spark, index):
    assert (
        deduplicate(documents(spark, []), index, commits=2).count()
        == index.entries().count()
        == 0
    )
