"""Tests for the corpus pipeline, using a synthetic corpus that exercises every stage."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cohortcast.sources.workspace import materialize
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import documents, random_words

METADATA_SCHEMA = "lang string, source string, n_chars long"
CONFLICTING_COLUMNS = (
    "score",
    "rejected",
    "n_dropped",
    "kept",
    "contaminated",
    "row",
    "id",
    "odd.name",
)
FIRST, SECOND, THIRD, FOURTH, ITEM = (
    " ".join(random_words(random.Random(seed), 80)) for seed in range(5)
)
LONG_TEXT = " ".join(random_words(random.Random(9), 200_000))
FOOTER = "subscribe to our letter"


@pytest.fixture
def folder(spark, tmp_path) -> str:
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_filters_expected_rows_and_preserves_other_columns(spark, folder):
    texts = [
        f"{FIRST}\n{FOOTER}",
        None,
        "",
        "404",
        f"{SECOND}\n{FOOTER}",
        FIRST,
        f"{SECOND} too",
        f"see {ITEM}",
        LONG_TEXT,
    ]
    rows = [*enumerate(texts), (9, THIRD), (9, THIRD), (None, FOURTH)]
    rows = [
        (doc_id, text, "w" if doc_id else None, None, len(text or ""))
        for doc_id, text in rows
    ]
    docs_df = input_df = documents(spark, rows, METADATA_SCHEMA).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine"))
    )
    expected_ids_by_stage = [
        [0, 4, 5, 6, 7, 8, 9, 9],
        [0, 4, 6, 7, 8, 9, 9],
        [0, 4, 7, 8, 9],
        [0, 4, 8, 9],
        [0, 4, 8, 9],
    ]
    for (name, stage), expected_ids in zip(
        corpus_pipeline.STAGES, expected_ids_by_stage, strict=True
    ):
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize(stage(spark, docs_df, folder), name)
        assert [doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")] == [
            None,
            *expected_ids,
        ], name
    expected_texts = sorted([f"{FIRST}\n{FOOTER}", SECOND, THIRD, FOURTH, LONG_TEXT])
    expected = [
        (text, len(text), True, *["mine"] * len(CONFLICTING_COLUMNS))
        for text in expected_texts
    ]
    assert (
        collect_sorted_rows(
            docs_df,
            "text",
            "n_chars",
            "round_trip",
            *(f"`{name}`" for name in CONFLICTING_COLUMNS),
        )
        == expected
    )


def test_pipeline_handles_empty_input(spark, folder):
    documents(spark, [], METADATA_SCHEMA).write.parquet(f"{folder}/documents.parquet")
    corpus_pipeline.main([folder, f"{folder}/output"])
    tokenized_df = spark.read.parquet(f"{folder}/output/bpe_round_trip")
    assert tokenized_df.count() == 0 and tokenized_df.columns[-3:] == [
        "token_ids",
        "n_tokens",
        "round_trip",
    ]
