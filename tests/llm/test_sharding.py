"""Tests for shard assignment against a pure-Python running-total reference."""

import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cohortcast.llm.sharding import assign_shards, write_shards
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents


def test_shards_are_contiguous_balanced_and_written_as_assigned(spark, tmp_path):
    rng = random.Random(1)
    texts = EDGE_CASE_TEXTS + ["é" * rng.randrange(900) for _ in range(1000)]
    rows = list(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in sorted(rows)]
    total = sum(len(data) + 16 for _, data in encoded)
    offset = 0
    slots = Counter()
    sizes = Counter()
    expected = []
    for doc_id, data in encoded:
        size = len(data) + 16
        shard = (2 * offset + size) * 11 // (2 * total)
        expected.append((doc_id, size, zlib.crc32(data), offset, shard, slots[shard]))
        offset, slots[shard], sizes[shard] = (
            offset + size,
            slots[shard] + 1,
            sizes[shard] + size,
        )
    assignment_df = assign_shards(documents(spark, rows), 11)
    assert collect_sorted_rows(assignment_df) == expected
    assert all(
        abs(sizes[shard] - total / 11) <= max(row[1] for row in expected)
        for shard in range(11)
    )

    write_shards(documents(spark, rows), assignment_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_rows(written_df, "doc_id", "shard") == collect_sorted_rows(
        assignment_df, "doc_id", "shard"
    )
    assert collect_sorted_rows(written_df, "doc_id", "text") == sorted(rows)


def test_duplicate_rows_and_null_ids_get_distinct_slots(spark):
    docs_df = documents(spark, [(None, None)] * 2 + [(7, "")] * 4).withColumns(
        {"size": F.lit(-1), "shard": F.lit("x")}
    )
    expected = [(0, 0, 7), (0, 1, 7), (1, 0, 7), (1, 1, 7), (2, 0, None), (2, 1, None)]
    assert (
        collect_sorted_rows(assign_shards(docs_df, 3), "shard", "slot", "doc_id")
        == expected
    )


def test_oversized_document_leaves_other_spanned_shards_empty(spark):
    assignment_df = assign_shards(documents(spark, ["a", "b" * 5_000_000, "c"]), 5)
    assert collect_sorted_rows(assignment_df, "doc_id", "shard", "slot") == [
        (0, 0, 0),
        (1, 2, 0),
        (2, 4, 0),
    ]


def test_empty_input_writes_no_shards_and_zero_shard_count_raises(spark, tmp_path):
    docs_df = documents(spark, [])
    write_shards(docs_df, assign_shards(docs_df, 4), str(tmp_path / "shards"))
    assert not list(tmp_path.glob("shards/shard=*"))
    with pytest.raises(ValueError):
        assign_shards(docs_df, 0)
