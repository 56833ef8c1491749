"""Pipeline that turns raw documents into tokenized training text.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All stages but the last
preserve the input columns, regardless of their names. Texts are never truncated, and empty input produces empty
output. Rows with a null ID sort last. Duplicate rows are kept or dropped together until the third stage
deduplicates them.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.llm import bpe
from cohortcast.llm.byte_level import resolve_vocabulary_path
from cohortcast.llm.decontamination import find_contamination
from cohortcast.llm.documents import read_table, sanitize_text
from cohortcast.llm.language_id import fit_language_classifier, identify_languages
from cohortcast.llm.line_dedup import deduplicate_lines
from cohortcast.llm.near_dedup import drop_near_duplicates
from cohortcast.llm.queries import RANK_FILE
from cohortcast.session import build_session
from cohortcast.sources.workspace import clearing_up, create_work_folder


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is ambiguous between two labeled languages.

    Unlabeled rows are classified like any other. If there are no labels, every text containing a letter is kept.
    """
    return (
        identify_languages(_pack_original_row(docs), fit_language_classifier(docs))
        .where("NOT rejected")
        .select("row.*")
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that appear in an earlier document, and drop documents that this reduces to whitespace.

    ``n_chars`` is recomputed for modified texts. Null and empty texts pass through unchanged.
    """
    deduplicated = deduplicate_lines(_pack_original_row(docs)).where(
        (F.col("n_dropped") == 0) | F.col("text").rlike(r"\S")
    )
    updated_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField(
            "n_chars",
            F.when(F.col("n_dropped") > 0, n_chars).otherwise(F.col("row.n_chars")),
        )
    return deduplicated.select(updated_row.alias("row")).select("row.*")


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, using 80% similarity over five-word shingles.

    Null and empty texts never match and are always kept.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words are in passages matching the benchmark.

    Null and empty texts are kept. If the benchmark is empty, all documents are kept.
    """
    scored_docs = find_contamination(
        _pack_original_row(docs), read_table(spark, sf_dir, "benchmark")
    )
    return scored_docs.where("NOT contaminated").select("row.*")


def tokenize(
    spark: SparkSession, docs: DataFrame, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip``, which is true if the IDs decode to the original text.

    Null and empty texts have no tokens. Existing columns with the same names are overwritten.
    """
    tokenizer = bpe.load_ranks(resolve_vocabulary_path(RANK_FILE, tokenizer_dir))
    is_lossless = F.col("decoded_bytes") == sanitize_text().cast("binary")
    derived_columns = {
        "n_tokens": F.size("token_ids").cast("long"),
        "round_trip": is_lossless,
    }
    return (
        bpe.round_trip(docs, tokenizer)
        .withColumns(derived_columns)
        .drop("decoded_bytes")
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", drop_contaminated),
    ("bpe_round_trip", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final result.

    Each stage writes to a new subdirectory named after it, under ``output_dir`` or, by default, a shared directory
    that is deleted when the application ends. A stage's intermediate tables are removed as soon as it completes.
    """
    docs = read_table(spark, sf_dir, "documents")
    output_dir = output_dir or create_work_folder(spark, "corpus")
    for name, stage in STAGES:
        with clearing_up():
            stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into tokenized training text."
    )
    parser.add_argument(
        "inputs", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="where each stage gets a new folder for its result"
    )
    args = parser.parse_args(argv)
    tokenized = run(build_session(), args.inputs, args.output)
    tokenized.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


def _pack_original_row(docs: DataFrame) -> DataFrame:
    """Select the ID and text, and pack all columns into a ``row`` struct so that operators cannot overwrite them."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


if __name__ == "__main__":
    main()
