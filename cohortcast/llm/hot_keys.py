"""Compute a per-key minimum on skewed data, where one key may account for much of the corpus."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.session import get_shuffle_partitions

# A key is hot if its rows alone would fill 1 / HOT_KEYS_PER_PARTITION of an average partition.
HOT_KEYS_PER_PARTITION = 2
# Expected number of sampled rows for a key at the hot-key threshold.
HOT_KEY_SAMPLE_HITS = 50


def with_min_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], by_range: bool = False
) -> DataFrame:
    """Add ``first_holder``, the minimum of column ``order_by[0]`` for each key.

    Rows are hash- or range-partitioned by key and sorted by ``order_by`` within each key, so a streaming window
    reads the minimum from the first row. To avoid skew, hot keys get their minimum from a partial aggregation
    and their rows are salted with ``order_by[0]``.
    ``df`` is scanned more than once and must not contain nulls.
    """
    value_col = order_by[0]
    hot_key_mins = (
        df.join(F.broadcast(_detect_hot_keys(df, key)), list(key))
        .groupBy(*key)
        .agg(F.min(value_col).alias("hot_first"))
    )
    salted = df.join(F.broadcast(hot_key_mins), list(key), "left").withColumn(
        "slice", F.when(F.col("hot_first").isNotNull(), F.col(value_col))
    )
    if by_range:
        salted = salted.repartitionByRange(*key, "slice")
    running_window = (
        Window.partitionBy(*key, "slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    min_value = F.coalesce("hot_first", F.first(value_col).over(running_window))
    return salted.withColumn("first_holder", min_value).drop("hot_first", "slice")


def _detect_hot_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Detect hot keys by sampling, at most two per partition. Sampling affects only partitioning, never results."""
    max_keys = HOT_KEYS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    key_counts = (
        df.sample(min(1.0, HOT_KEY_SAMPLE_HITS * max_keys / max(df.count(), 1)), seed=0)
        .groupBy(*key)
        .count()
    )
    return (
        key_counts.where(F.col("count") >= HOT_KEY_SAMPLE_HITS)
        .orderBy(F.desc("count"), *key)
        .limit(max_keys)
        .select(*key)
    )
