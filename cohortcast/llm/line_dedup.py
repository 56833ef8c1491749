"""Cross-document line deduplication, which removes boilerplate such as menus, footers and licence notices.

The deduplication key is the line with surrounding whitespace trimmed and A-Z lowercased. For each key, the document
with the smallest ``doc_id`` keeps all its occurrences, and the line is dropped from every other document.

Only 128-bit hashes are sorted. The output is a keep bitmap per document, which can be stored and applied to the
text later. Bitmaps use word-aligned run-length encoding: each entry encodes ``fill`` words of 64 kept lines, followed
by one literal word of ``bits``, least significant bit first. Lines after the last entry are kept.

A null or empty text counts as one empty line. Rows with the same ``doc_id`` are not deduplicated against each other,
so duplicate rows get the same result. Rows with a null id are treated as a single document that sorts last. Empty
input gives empty output, and output columns overwrite existing columns of the same name.
"""

from string import ascii_lowercase, ascii_uppercase, whitespace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.arrays import let
from cohortcast.llm.documents import KEY, join_by_key, key_columns, sanitize_text
from cohortcast.llm.hot_keys import with_min_per_key
from cohortcast.sources.workspace import materialize

MIN_CHARS = 10
LINES_PER_BITMAP_WORD = 64


def build_keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Return the document key, ``keep_bitmap`` and ``n_dropped`` for each document with lines to drop.

    Lines shorter than ``min_chars`` code points after trimming are always kept.
    """
    line_hashes = materialize(_hash_lines(docs, min_chars), "line-hashes")
    lines_with_min_id = with_min_per_key(
        line_hashes, ["hash_high", "hash_low"], ["id", "position"], by_range=True
    )
    drop_masks = (
        lines_with_min_id.where("id <> first_holder")
        .groupBy(
            *KEY, F.expr(f"int(position DIV {LINES_PER_BITMAP_WORD})").alias("word")
        )
        .agg(
            F.expr(f"bit_or(shiftleft(1L, position % {LINES_PER_BITMAP_WORD}))").alias(
                "dropped"
            )
        )
        .groupBy(*KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("word", "dropped"))).alias("words"),
            F.sum(F.bit_count("dropped")).alias("n_dropped"),
        )
    )

    def encode_entry(current: Column, index: Column) -> Column:
        previous = F.coalesce(F.get("words", index - 1)["word"], F.lit(-1))
        return F.struct(
            (current["word"] - previous - 1).alias("fill"),
            F.bitwise_not(current["dropped"]).alias("bits"),
        )

    return materialize(
        drop_masks.select(
            *KEY, F.transform("words", encode_entry).alias("keep_bitmap"), "n_dropped"
        ),
        "bitmaps",
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter each row's ``text`` by its bitmap, adding ``n_lines`` (before filtering), ``n_dropped`` and ``keep_bitmap``.

    Documents with no dropped lines keep their original text, even if null, and get a null bitmap.
    """
    return join_by_key(docs, bitmaps, "left").withColumns(
        {
            "n_lines": F.size(_split_lines()).cast("long"),
            "n_dropped": F.coalesce("n_dropped", F.lit(0)),
            "text": F.when(F.isnull("keep_bitmap"), F.col("text")).otherwise(
                _filter_text_by_bitmap(F.col("keep_bitmap"))
            ),
        }
    )


def deduplicate_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Deduplicate lines across a corpus by building and applying its keep bitmaps."""
    return apply_bitmaps(docs, build_keep_bitmaps(docs, min_chars))


def _split_lines() -> Column:
    return F.split(sanitize_text(), "\n")


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    line_key = F.translate("line", ascii_uppercase, ascii_lowercase)
    return (
        docs.select(*key_columns(), "text")
        .select(*KEY, F.posexplode(_split_lines()).alias("position", "line"))
        .withColumn("line", F.btrim("line", F.lit(whitespace)))
        .where(F.length("line") >= min_chars)
        .withColumns(
            {
                "hash_high": F.xxhash64(line_key),
                "hash_low": F.xxhash64(F.lit(1), line_key),
            }
        )
        .drop("line")
    )


def _filter_text_by_bitmap(bitmap: Column) -> Column:
    keep_all_mask = F.lit(-1).cast("long")

    def decode_entry(entry: Column) -> Column:
        return F.array_append(
            F.array_repeat(keep_all_mask, entry["fill"]), entry["bits"]
        )

    def filter_lines(words: Column) -> Column:
        def is_kept(_: Column, position: Column) -> Column:
            word = F.coalesce(
                F.get(words, (position / LINES_PER_BITMAP_WORD).cast("int")),
                keep_all_mask,
            )
            return F.bit_get(word, position % LINES_PER_BITMAP_WORD) == 1

        return F.filter(_split_lines(), is_kept)

    return F.array_join(
        let(F.flatten(F.transform(bitmap, decode_entry)), filter_lines), "\n"
    )
