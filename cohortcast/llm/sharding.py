"""Split a corpus, ordered by document id, into contiguous shards of roughly equal byte size."""

from collections.abc import Iterable
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.llm.documents import MAX_DOC_ID
from cohortcast.session import get_shuffle_partitions
from cohortcast.sources.workspace import materialize

# Per-document overhead on top of the text: an id and a length.
ROW_BYTES = 16


def assign_shards(docs: DataFrame, num_shards: int) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``text_crc32``, global ``byte_offset``, ``shard`` and in-shard ``slot``.

    Shard boundaries are evenly spaced by bytes, and each document goes to the shard containing its midpoint. A shard
    therefore deviates from the target size by at most the largest document, and is empty only if a document exceeds
    the target. Texts are read once and never shuffled.

    Null texts count as zero bytes. Null ids sort last, and rows with the same id are ordered by checksum and size.
    Each duplicate row gets its own slot. Empty input produces empty output, and other columns are not read.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    sizes = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.length(text).cast("long") + ROW_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.monotonically_increasing_id().alias("arrival"),
    )
    sort_keys = [
        F.asc_nulls_last("doc_id"),
        F.col("text_crc32"),
        F.col("size"),
        F.col("arrival"),
    ]
    shard_id = F.expr(
        f"int(CAST(2 * byte_offset + size AS DECIMAL(20)) * {num_shards} DIV (2 * total_bytes))"
    )
    assignment = materialize(
        _with_prefix_sums(materialize(sizes, "sizes"), sort_keys).withColumn(
            "shard", shard_id
        ),
        "placed",
    )
    shard_starts = assignment.groupBy("shard").agg(
        F.min("row_offset").alias("first_row")
    )
    return assignment.join(F.broadcast(shard_starts), "shard").selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "byte_offset",
        "shard",
        "row_offset - first_row AS slot",
    )


def write_shards(docs: DataFrame, assignment: DataFrame, path: str) -> None:
    """Write the documents to a new Parquet dataset partitioned by assigned ``shard``, with files sorted by id.

    Shards are id ranges, so a binary search over their first ids locates each document, and texts are shuffled only
    for sorting. If rows with the same id span a shard boundary, they are all written to the last of those shards.
    """
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ID))
    boundaries = sorted(assignment.groupBy("shard").agg(F.min(doc_id)).collect()) or [
        (0, MAX_DOC_ID)
    ]
    shard_ids, first_ids = map(_long_array_literal, zip(*boundaries))

    def bisect_step(index: Column, step: Column) -> Column:
        return F.when(F.get(first_ids, index + step) <= doc_id, index + step).otherwise(
            index
        )

    steps = F.lit(
        [1 << power for power in reversed(range(len(boundaries).bit_length()))]
    )
    sharded = docs.withColumn(
        "shard", F.get(shard_ids, F.aggregate(steps, F.lit(0), bisect_step))
    )
    sharded.repartitionByRange(doc_id).sortWithinPartitions(
        "shard", doc_id
    ).write.partitionBy("shard").parquet(path)


def _with_prefix_sums(sizes: DataFrame, sort_keys: list[Column]) -> DataFrame:
    """Add global byte and row offsets: earlier range partitions' totals plus the prefix sum within the partition."""
    num_partitions = get_shuffle_partitions(sizes.sparkSession)
    # Range bounds are sampled, so materialize the partitions to keep them consistent across both reads.
    partitioned = materialize(
        sizes.repartitionByRange(num_partitions, *sort_keys).withColumn(
            "part", F.spark_partition_id()
        ),
        "ranges",
    )
    partition_bytes = [0] * num_partitions
    partition_rows = [0] * num_partitions
    for partition_id, size, count in (
        partitioned.groupBy("part").agg(F.sum("size"), F.count("*")).collect()
    ):
        partition_bytes[partition_id], partition_rows[partition_id] = size, count
    running_window = (
        Window.partitionBy("part")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def sum_preceding(value: Column, totals: list[int]) -> Column:
        return (
            F.get(_long_array_literal(accumulate(totals, initial=0)), "part")
            + F.sum(value).over(running_window)
            - value
        )

    return partitioned.withColumns(
        {
            "byte_offset": sum_preceding(F.col("size"), partition_bytes),
            "row_offset": sum_preceding(F.lit(1), partition_rows),
            "total_bytes": F.lit(sum(partition_bytes)).cast("long"),
        }
    )


def _long_array_literal(numbers: Iterable[int]) -> Column:
    """Build a constant array from a single string literal, so planning stays cheap with thousands of elements."""
    return F.split(F.lit(",".join(map(str, numbers))), ",").cast("array<long>")
