"""Queries that run each operator on a full table in a data directory, replacing long outputs with digests."""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.llm import bpe
from cohortcast.llm.byte_level import resolve_vocabulary_path
from cohortcast.llm.decontamination import find_contamination
from cohortcast.llm.documents import read_table, sanitize_text
from cohortcast.llm.exact_dedup import DigestIndex, deduplicate
from cohortcast.llm.html_text import extract_text
from cohortcast.llm.language_id import fit_language_classifier, identify_languages
from cohortcast.llm.line_dedup import deduplicate_lines
from cohortcast.llm.lm_scoring import fit_language_model, score_documents
from cohortcast.llm.minhash import SimilarityConfig
from cohortcast.llm.near_dedup import find_near_duplicates
from cohortcast.llm.sharding import assign_shards
from cohortcast.llm.token_counts import MergeTable, count_tokens
from cohortcast.sources.workspace import create_work_folder

SQL_FOLDER = Path(__file__).parent / "sql"
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from classifier training."""
    docs = read_table(spark, sf_dir, "documents").withColumn(
        "held_out", _fold_id(3) == 1
    )
    predictions = identify_languages(
        docs, fit_language_classifier(docs.where("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def exact_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Determine which exact duplicate to keep by loading all documents into a new digest index in two commits."""
    index = DigestIndex(spark, create_work_folder(spark, "digest-index"))
    return deduplicate(read_table(spark, sf_dir, "documents"), index, commits=2)


def lm_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's log-probability, holding out a tenth of the documents from model training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _fold_id(10) == 0
    model = fit_language_model(docs.where(~held_out))
    return (
        score_documents(docs, model)
        .withColumns(
            {
                "held_out": held_out,
                "train_tokens": F.lit(model.train_tokens).cast("long"),
            }
        )
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            "n_known",
            "train_tokens",
            "base_score",
            "score",
            "perplexity",
        )
    )


def decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and summarize the matching items."""
    return find_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _array_digest("item_ids").alias("items_sha256"),
        "contaminated",
    )


def html_extraction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the title and visible text of each page."""
    return extract_text(read_table(spark, sf_dir, "pages")).select(
        "page_id", "url", "title", "text", "n_chars"
    )


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of duplicate lines dropped from each document and a digest of the remaining text."""
    deduplicated = deduplicate_lines(read_table(spark, sf_dir, "documents"))
    return deduplicated.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(sanitize_text(), 256).alias("kept_sha256"),
    )


def bpe_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded bytes."""
    tokenizer = bpe.load_ranks(resolve_vocabulary_path(RANK_FILE, tokenizer_dir))
    return bpe.round_trip(read_table(spark, sf_dir, "documents"), tokenizer).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _array_digest("token_ids").alias("ids_sha256"),
        F.sha2("decoded_bytes", 256).alias("decoded_sha256"),
    )


def token_counts(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    merges = MergeTable(resolve_vocabulary_path(TOKENIZER_FILE, tokenizer_dir))
    counts_df = count_tokens(read_table(spark, sf_dir, "documents"), merges)
    return counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def sharding(spark: SparkSession, sf_dir: str, shards: int = 40) -> DataFrame:
    """Assign each document a shard and slot, balanced by bytes. Assignments may change if a shard is added."""
    return (
        assign_shards(read_table(spark, sf_dir, "documents"), shards)
        .withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})
        .select(
            "doc_id",
            "size",
            "text_crc32",
            "law",
            "shard",
            "slot",
            "grown_shard",
            "byte_offset",
        )
    )


def near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates by linking documents with at least 85% Jaccard similarity on three-word shingles."""
    components = find_near_duplicates(
        read_table(spark, sf_dir, "documents"),
        SimilarityConfig(shingle_words=3, percent=85),
    )
    return components.select("doc_id", "n_shingles", "component_id", "kept")


def _fold_id(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def _array_digest(column: str) -> Column:
    return F.sha2(F.concat_ws(",", F.col(column).cast("array<string>")), 256)
