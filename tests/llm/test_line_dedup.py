"""Tests for line deduplication against a pure-Python reference and hand-computed bitmaps."""

import random
from string import whitespace

from pyspark.sql import functions as F

from cohortcast.llm.hot_keys import with_min_per_key
from cohortcast.llm.line_dedup import deduplicate_lines, build_keep_bitmaps
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, lower_ascii

FOOTER = "all rights reserved"


def test_matches_reference_implementation(spark):
    rng = random.Random(1)
    line_pool = [
        "",
        "nine char",
        "ten chars!",
        "TEN Chars!\r",
        "\x0b ten chars!",
        "\xa0ten chars!",
    ]
    line_pool += [
        "É" * 10,
        "é" * 10,
        "😀" * 9,
        *(f"line number {number}" for number in range(3000)),
    ]
    texts = [
        "\n".join(
            rng.choices(
                line_pool[: rng.choice([9, 99, 3000])], k=rng.choice([1, 5, 200])
            )
        )
        for _ in range(60)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "\n".join(rng.choices(line_pool, k=200_000)),
    ]
    first_doc_by_key, expected = {}, []
    for doc_id, text in enumerate(texts):
        keyed_lines = [
            (line, lower_ascii(line.strip(whitespace)))
            for line in (text or "").split("\n")
        ]
        retained_lines = [
            line
            for line, key in keyed_lines
            if len(key) < 10 or first_doc_by_key.setdefault(key, doc_id) == doc_id
        ]
        expected.append(
            (
                doc_id,
                len(keyed_lines),
                len(keyed_lines) - len(retained_lines),
                text and "\n".join(retained_lines),
            )
        )
    assert (
        collect_sorted_rows(
            deduplicate_lines(documents(spark, texts)),
            "doc_id",
            "n_lines",
            "n_dropped",
            "text",
        )
        == expected
    )


def test_bitmap_stores_only_64_bit_words_with_dropped_lines(spark):
    lines = [FOOTER if index in (0, 2, 64 * 5 + 63) else "-" for index in range(1000)]
    bitmaps = build_keep_bitmaps(documents(spark, [FOOTER, "\n".join(lines)]))
    assert collect_sorted_rows(bitmaps, "id", "keep_bitmap", "n_dropped") == [
        (1, [(0, ~0b101), (4, 2**63 - 1)], 3)
    ]


def test_handles_null_ids_duplicate_ids_and_column_name_collisions(spark):
    rows = [
        (None, f"x\n{FOOTER}"),
        (4, FOOTER),
        (4, f"{FOOTER}\n{FOOTER}"),
        *[(5, f"{FOOTER}\ny")] * 2,
        (5, "z"),
    ]
    docs = documents(spark, rows).withColumns(
        dict.fromkeys(("id", "line", "N_DROPPED", "_added"), F.lit("mine"))
    )
    assert collect_sorted_rows(
        deduplicate_lines(docs), "doc_id", "text", "n_dropped", "id"
    ) == [
        (None, "x", 1, "mine"),
        (4, FOOTER, 0, "mine"),
        (4, f"{FOOTER}\n{FOOTER}", 0, "mine"),
        *[(5, "y", 1, "mine")] * 2,
        (5, "z", 0, "mine"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(documents(spark, [])).count() == 0


def test_hot_key_is_distributed_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 10)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    skewed_df = session.range(5, 20_000, numPartitions=2).selectExpr(
        "IF(id % 4 = 0, id, -1) AS key", "id"
    )
    results = with_min_per_key(skewed_df, ["key"], ["id"], by_range=True)
    results = results.withColumn("part", F.spark_partition_id()).toPandas()
    assert (results.first_holder == results.id.where(results.key >= 0, 5)).all()
    assert results.part.value_counts().max() < len(results) / 5
