"""Tests for winnowing-based decontamination against a brute-force n-gram search."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortcast.llm.decontamination import BROADCAST_BYTES, find_contamination
from cohortcast.llm.winnowing import ItemIndex, hash_alphanumeric_words, winnow
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    brute_force_benchmark_hits,
    documents,
    random_words,
)

ITEM_SCHEMA = "item_id long, text string"
# A tiny vocabulary makes repeated words, hash ties and overlapping matches common.
TEXT_FRAGMENTS = st.sampled_from(["a ", "a ", "A, ", "é.", "b"])
REPETITIVE_TEXTS = st.lists(
    st.lists(TEXT_FRAGMENTS, max_size=45).map("".join), max_size=6
)
PARAMETRIZE_JOIN_STRATEGIES = pytest.mark.parametrize(
    "broadcast_bytes", [BROADCAST_BYTES, -1], ids=["broadcast", "shuffled"]
)


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(REPETITIVE_TEXTS, REPETITIVE_TEXTS, st.sampled_from([1, 2, 5, 13]))
def test_item_index_has_no_false_negatives_or_positives(texts, items, window_size):
    item_ids = pa.array(map(str, range(len(items))), pa.string())
    word_counts, hit_positions, matched_ids = ItemIndex(
        item_ids, pa.array(items, pa.string()), window_size
    ).match(pa.array(texts, pa.string()))
    expected = [
        brute_force_benchmark_hits(text, list(enumerate(items)), window_size)
        for text in texts
    ]
    assert (
        list(zip(word_counts, hit_positions.to_pylist(), matched_ids.to_pylist()))
        == expected
    )


def test_fingerprint_density_is_about_25_percent():
    _, is_fingerprint = winnow(
        hash_alphanumeric_words(
            pa.array([" ".join(random_words(random.Random(1), 50_000))])
        ),
        13,
    )
    assert is_fingerprint.mean() == pytest.approx(0.25, abs=0.01)


@PARAMETRIZE_JOIN_STRATEGIES
def test_matches_brute_force_across_passage_lengths_and_edge_cases(
    spark, broadcast_bytes
):
    rng = random.Random(2)
    passages = [
        random_words(rng, size) for size in (1, 9, 12, 13, 14, 30, 30, 60, 60, 60, 60)
    ]
    items = [(item_id, " ".join(words)) for item_id, words in enumerate(passages)]
    items += [
        (100, items[9][1]),
        items[9],
        (None, "unnamed"),
        (50, None),
        (51, "?!"),
        (52, EDGE_CASE_TEXTS[-1][:1001]),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "an UNNAMED item",
        " ".join(random_words(rng, 30_000) + passages[10] + passages[2]),
    ]
    for words in passages * 6:
        excerpt = words[rng.choice([0, 0, 1, 5]) :][: rng.choice([12, 13, 99])]
        prefix, suffix = (random_words(rng, rng.randrange(3)) for _ in range(2))
        texts.append(",\n".join(prefix + excerpt + suffix).upper())
    rows = [
        (index if index % 3 else None, text) for index, text in enumerate(texts)
    ] * 2
    docs = documents(spark, rows).withColumns(
        dict.fromkeys(("n_hit", "item_id", "id"), F.lit("mine"))
    )
    results = find_contamination(
        docs, spark.createDataFrame(items, ITEM_SCHEMA), broadcast_bytes=broadcast_bytes
    ).collect()
    assert len(results) == len(rows)
    for row in results:
        assert (row.n_words, row.hit_words, row.item_ids) == brute_force_benchmark_hits(
            row.text, items
        )
        assert [
            position for start, end in row.hit_spans for position in range(start, end)
        ] == row.hit_words
        assert (row.n_hit, row.id) == (len(row.hit_words), "mine")


def test_five_percent_contamination_threshold_is_inclusive(spark):
    item = " ".join(random_words(random.Random(3), 13))
    docs = documents(spark, [item + " x" * 247, "x " * 248 + item, None])
    results = find_contamination(docs, spark.createDataFrame([(1, item)], ITEM_SCHEMA))
    expected = [(0, [(0, 13)], True), (1, [(248, 261)], False), (2, [], False)]
    assert (
        collect_sorted_rows(results, "doc_id", "hit_spans", "contaminated") == expected
    )


@PARAMETRIZE_JOIN_STRATEGIES
def test_empty_tables(spark, broadcast_bytes):
    benchmark = spark.createDataFrame([], ITEM_SCHEMA)
    for texts in ([], ["some words"]):
        results = find_contamination(
            documents(spark, texts), benchmark, broadcast_bytes=broadcast_bytes
        )
        assert collect_sorted_rows(results, "n_words", "item_ids", "contaminated") == [
            (2, [], False)
        ] * len(texts)
