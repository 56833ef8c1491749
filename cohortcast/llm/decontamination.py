"""Detect benchmark contamination in a corpus by word n-gram overlap.

Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A window is ``window`` consecutive
words of a benchmark item, or the entire item if it is shorter. A document word is a hit if it is part of a
sequence that matches a window.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.documents import (
    KEY,
    join_by_key,
    key_columns,
    sanitize_text,
    with_arrow_columns,
)
from cohortcast.llm.winnowing import (
    ItemIndex,
    guaranteed_spans,
    hash_alphanumeric_words,
    winnow,
)
from cohortcast.sources.workspace import materialize

WINDOW = 13
HIT_PERCENT = 5
# Broadcast threshold for the benchmark, and the per-item overhead in addition to its id and text.
BROADCAST_BYTES, ITEM_BYTES = 16 << 20, 16

MATCH_SCHEMA = "n_words long, hit_words array<int>, item_ids array<string>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    hit_percent: int = HIT_PERCENT,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_words``, ``hit_spans``, ``item_ids`` and ``contaminated`` to every row.

    Word positions are zero-based and spans are end-exclusive. Item ids are deduplicated and sorted as strings.
    A document is contaminated if it has any hits and they make up at least ``hit_percent`` percent of its words.

    The size of the benchmark (``item_id``, ``text``) is computed first. Up to ``broadcast_bytes``, its fingerprints
    are sent to every task and the corpus is scanned once without a shuffle. Larger benchmarks use a shuffle join
    on fingerprints.

    Null document or item text has no words, and an empty benchmark produces no hits. Rows are evaluated
    independently of their ids. Duplicate item ids are listed once; items with a null id still match but are not
    listed. Empty input yields empty output. Existing columns with the same names are overwritten.
    """
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"),
        sanitize_text().alias("item_text"),
    )
    size_bytes = (
        items.agg(
            F.sum(F.octet_length(F.concat_ws("", *items.columns)) + ITEM_BYTES)
        ).first()[0]
        or 0
    )
    match_fn = _match_by_broadcast if size_bytes <= broadcast_bytes else _match_by_join
    n_hit = F.size("hit_words").cast("long")
    result_columns = {
        "n_hit": n_hit,
        "hit_spans": _positions_to_spans(F.col("hit_words")),
        "item_ids": F.sort_array(F.array_distinct(F.array_compact("item_ids"))),
        "contaminated": (n_hit > 0) & (100 * n_hit >= hit_percent * F.col("n_words")),
    }
    return match_fn(docs, items, window).withColumns(result_columns)


def _match_by_broadcast(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    item_ids, texts = (column.combine_chunks() for column in items.toArrow().columns)
    return with_arrow_columns(
        docs, sanitize_text(), MATCH_SCHEMA, ItemIndex(item_ids, texts, window).match
    )


def _match_by_join(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Join on fingerprints to find candidate document-item pairs, then extend matches for those pairs only."""

    def compute_spans(texts: pa.Array) -> list[np.ndarray]:
        return [guaranteed_spans(hash_alphanumeric_words(texts).lengths, window)]

    def match_pairs(pairs: pa.StructArray) -> tuple:
        return ItemIndex(
            pairs.field("item_id"), pairs.field("item_text"), window
        ).match(pairs.field("text"))

    items = with_arrow_columns(
        items.distinct(), F.col("item_text"), "span int", compute_spans
    )
    items = materialize(
        items.withColumn("item", F.monotonically_increasing_id()), "items"
    )
    texts = docs.select(*key_columns(), sanitize_text().alias("text"))
    candidates = [
        _extract_fingerprints(texts, "text", span, KEY).join(
            _extract_fingerprints(
                items.where(F.col("span") == span), "item_text", span, ["item"]
            ),
            "fingerprint",
        )
        for span in {window, *items.agg(F.collect_set("span")).first()[0]}
    ]
    pairs = materialize(
        reduce(DataFrame.union, candidates).select(*KEY, "item").distinct(),
        "candidates",
    )
    pairs = texts.join(pairs.join(items, "item"), KEY)
    hits = with_arrow_columns(
        pairs,
        F.struct("text", "item_id", "item_text"),
        MATCH_SCHEMA,
        match_pairs,
        budget=1 << 16,
    )
    hits_by_doc = (
        hits.select(*KEY, F.inline(F.arrays_zip("hit_words", "item_ids")))
        .groupBy(*KEY)
        .agg(
            *[
                F.sort_array(F.collect_set(name)).alias(name)
                for name in ("hit_words", "item_ids")
            ]
        )
    )
    with_counts = with_arrow_columns(
        docs,
        sanitize_text(),
        "n_words long",
        lambda batch: [hash_alphanumeric_words(batch).lengths],
    )
    with_hits = join_by_key(with_counts, materialize(hits_by_doc, "hits"), "left")
    return with_hits.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("hit_words", "item_ids")}
    )


def _extract_fingerprints(
    df: DataFrame, text_col: str, span: int, key: list[str]
) -> DataFrame:
    def fingerprint_batch(texts: pa.Array) -> list[pa.Array]:
        words = hash_alphanumeric_words(texts)
        hashes, selected = winnow(words, span)
        return [words.holding(hashes.view(np.int64)).where(selected).to_lists()]

    fingerprinted = with_arrow_columns(
        df, F.col(text_col), "fingerprints array<long>", fingerprint_batch
    )
    return fingerprinted.select(
        *key, F.explode(F.array_distinct("fingerprints")).alias("fingerprint")
    )


def _positions_to_spans(positions: Column) -> Column:
    """Collapse ascending positions into end-exclusive spans of consecutive values."""
    successors = F.transform(positions, lambda position: position + 1)
    starts = F.array_except(positions, successors)
    ends = F.array_except(successors, positions)
    return F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
