"""Tests for the full-table queries on sample data, checked against reference SQL or held-out rows."""

import hashlib
import re

import duckdb
import pytest

from cohortcast.llm import queries
from cohortcast.plain_sql import load_statements
from tests.comparison import assert_same_rows

SQL_STATEMENTS = load_statements([queries.SQL_FOLDER])


@pytest.fixture(scope="module")
def database(medium_folder):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages"):
            connection.read_parquet(f"{medium_folder}/{table}.parquet").create_view(
                table
            )
        yield connection


@pytest.mark.parametrize(
    "name", ["exact_dedup", "decontamination", "line_dedup", "near_dedup"]
)
def test_query_matches_reference_sql(spark, medium_folder, database, name):
    assert_same_rows(
        getattr(queries, name)(spark, medium_folder),
        database.sql(SQL_STATEMENTS[name]).to_arrow_table(),
    )


def test_language_model_has_exact_counts_and_beats_unigram_baseline_on_held_out_texts(
    spark, medium_folder, database
):
    scores = queries.lm_scoring(spark, medium_folder).toArrow()
    database.register("folds", scores.select(["doc_id", "held_out"]))
    expected = database.sql(SQL_STATEMENTS["unigram_scores"]).to_arrow_table()
    assert_same_rows(scores.select(expected.column_names), expected)
    held_out = scores.to_pandas().query("held_out")
    assert (held_out.score - held_out.base_score).sum() / held_out.n_tokens.sum() > 0.2


def test_language_id_is_accurate_on_held_out_documents(spark, medium_folder, database):
    predictions = queries.language_id(spark, medium_folder).toPandas().query("held_out")
    predictions = predictions.merge(database.table("documents").df())
    assert (
        len(predictions) > 250
        and (predictions.lang_pred == predictions.lang).mean() > 0.98
        and predictions.ambiguous.mean() < 0.01
    )


def test_bpe_round_trip_preserves_every_document(spark, medium_folder, database):
    digests = {
        row.doc_id: row.decoded_sha256
        for row in queries.bpe_round_trip(spark, medium_folder).collect()
    }
    texts = database.sql("SELECT doc_id, coalesce(text, '') FROM documents").fetchall()
    assert digests == {
        doc_id: hashlib.sha256(text.encode()).hexdigest() for doc_id, text in texts
    }


def test_all_shards_are_used_and_sizes_match_byte_counts(spark, medium_folder):
    joined = (
        queries.sharding(spark, medium_folder)
        .join(queries.token_counts(spark, medium_folder), "doc_id")
        .toPandas()
    )
    assert (
        set(joined.shard) == set(range(40))
        and (joined["size"] == joined.n_bytes + 16).all()
    )


def test_html_extraction_keeps_paragraphs_and_strips_scripts(
    spark, medium_folder, database
):
    pages = (
        queries.html_extraction(spark, medium_folder)
        .toPandas()
        .merge(database.table("pages").df(), how="right")
    )
    for html, text in zip(pages.html, pages.text):
        assert all(
            " ".join(paragraph.split()) in text
            for paragraph in re.findall("<p>([^<&]+)</p>", html)
        )
        assert not any(
            script in text for script in re.findall("<script>(.+?)</script>", html)
        )
