"""Joins and running aggregates that stay parallel when keys are skewed."""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.session import get_shuffle_partitions
from cohortcast.sources.workspace import materialize

# Maximum number of id or key rows to broadcast (about 20 MB).
BROADCAST_ROWS = 200_000
# Maximum number of values in an IN filter pushed down to a scan.
FILTER_VALUES = 40
# Approximate upper bound on the copies of one row that a task produces.
USERS_PER_SLICE = 128
BLOCK_BITS = 16
# Maximum number of 64-bit words in a Bloom filter (about 20 MB).
SIEVE_WORDS = 2**19


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint to a DataFrame of ids or keys if its row count is within the limit.

    Spark overestimates the output size of a join or filter, and would shuffle the other side before
    learning the actual size. Larger inputs fall back to a shuffle join, where Spark splits skewed partitions.
    """
    return F.broadcast(keys) if fits_broadcast(keys) else keys


def fits_broadcast(keys: DataFrame) -> bool:
    return _limit_for_broadcast_check(keys).count() <= BROADCAST_ROWS


def _limit_for_broadcast_check(keys: DataFrame) -> DataFrame:
    """Take just enough rows to check the broadcast limit. A single task can stop early and needs no shuffle."""
    return keys.coalesce(1).limit(BROADCAST_ROWS + 1)


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches for ``keys`` and definite non-matches.

    The keys are broadcast as a fixed-size Bloom filter. The false positive rate grows with the number of keys,
    so the possible matches still need an exact join.
    """
    key_hash = F.xxhash64(
        *[F.col(name).try_cast(rows.schema[name].dataType) for name in keys.columns]
    )
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(_digest, {shift}) & 63))"
        for shift in (40, 46, 52)
    )
    bloom_cols = {
        "_word": F.pmod("_digest", F.lit(SIEVE_WORDS)),
        "_bits": F.expr(bitmask_sql),
    }
    hashed_rows, hashed_keys = (
        df.withColumn("_digest", key_hash).withColumns(bloom_cols)
        for df in (rows, keys)
    )
    bloom_filter = hashed_keys.groupBy("_word").agg(F.bit_or("_bits").alias("_known"))
    probed_rows = hashed_rows.join(F.broadcast(bloom_filter), "_word", "left")
    might_match = F.expr("(_known & _bits) <=> _bits")
    return probed_rows.where(might_match).select(*rows.columns), probed_rows.where(
        ~might_match
    ).select(*rows.columns)


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Allow Spark to split skewed partitions when an aggregate is joined on its grouping key.

    Spark only does this when the join shuffles both sides. The coalesce moves no rows, but hides the
    existing partitioning from the planner.
    """
    return aggregated_df.coalesce(get_shuffle_partitions(aggregated_df.sparkSession))


def fan_out(
    rows: DataFrame,
    consumers: DataFrame,
    on: Sequence[str],
    together: Sequence[str] = (),
) -> DataFrame:
    """Replicate a version's rows for each of its consumers (the scenarios or runs that use it)."""
    return plan_fan_out(consumers, on, together)(rows)


def plan_fan_out(
    consumers: DataFrame, on: Sequence[str], together: Sequence[str] = ()
) -> Callable[[DataFrame], DataFrame]:
    """Build a ``fan_out`` join reusable across tables. Counts ``consumers``, which must hold only ids and years.

    The join outputs far more rows than it reads, which Spark's skew handling cannot detect. Consumers of
    a heavily used version are therefore salted, and its rows are replicated once per salt and spread across
    tasks. A small ``consumers`` table is broadcast and, if it uses only a few versions or years, a filter on
    them is pushed down to the scans. A large one is shuffled.

    Rows of a version with the same values in the ``together`` columns are co-located so that their copies
    compress well in the next shuffle. Each such group must be small.
    """
    on = list(on)
    distinct_value_exprs = [
        f"slice(collect_set({name}), 1, {FILTER_VALUES + 1})" for name in on
    ]
    consumers_per_key = (
        _limit_for_broadcast_check(consumers)
        .groupBy(*on)
        .agg(F.count("*").alias("users"))
    )
    consumer_count, max_fan_out, *key_values = consumers_per_key.selectExpr(
        "sum(users)", "max(users)", *distinct_value_exprs
    ).first()
    can_broadcast = (consumer_count or 0) <= BROADCAST_ROWS

    def apply_key_filters(rows: DataFrame) -> DataFrame:
        for name, values in zip(on, key_values):
            if can_broadcast and 0 < len(values) <= FILTER_VALUES:
                rows = rows.where(F.col(name).isin(sorted(values)))
        return rows

    if can_broadcast and (max_fan_out or 0) <= USERS_PER_SLICE:
        return lambda rows: apply_key_filters(rows).join(F.broadcast(consumers), on)

    salt_counts = consumers.groupBy(*on).agg(
        F.ceil(F.count("*") / USERS_PER_SLICE).alias("slices")
    )
    hot_keys = broadcast_if_small(
        materialize(salt_counts.where("slices > 1"), "popular-versions")
    )
    salted_consumers = with_salt(
        consumers.join(hot_keys, on, "left"), consumers.columns
    )

    def join_with_salt(rows: DataFrame) -> DataFrame:
        replicated_rows = replicate_for_salts(
            apply_key_filters(rows).join(hot_keys, on, "left")
        )
        if not can_broadcast:
            return replicated_rows.join(
                salted_consumers.hint("merge"), [*on, "slice"]
            ).drop("slice")
        num_partitions = max(
            get_shuffle_partitions(rows.sparkSession),
            math.ceil(max_fan_out / USERS_PER_SLICE),
        )
        partition_cols = [*on, "slice", *together] if together else []
        return (
            replicated_rows.repartition(num_partitions, *partition_cols)
            .join(F.broadcast(salted_consumers), [*on, "slice"])
            .drop("slice")
        )

    return join_with_salt


def with_salt(
    rows: DataFrame, by: Sequence[str], salt_count_col: str = "slices"
) -> DataFrame:
    """Add a salt column, ``slice``: the hash of the ``by`` columns modulo ``salt_count_col`` (1 if null)."""
    return rows.withColumn(
        "slice", F.pmod(F.xxhash64(*by), F.coalesce(salt_count_col, F.lit(1)))
    ).drop(salt_count_col)


def replicate_for_salts(rows: DataFrame, salt_count_col: str = "slices") -> DataFrame:
    """Replicate each row once per salt value (``slice``) of its key, for joining to the output of ``with_salt``."""
    return rows.withColumn(
        "slice", F.expr(f"explode(sequence(0, coalesce({salt_count_col}, 1) - 1))")
    ).drop(salt_count_col)


def with_preceding_aggregates(
    rows: DataFrame,
    group: Sequence[str],
    position: Column,
    aggregates: Mapping[str, tuple[Callable[[str], Column], Column]],
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Add aggregates over the rows of the same group that have a smaller ``position``.

    Equivalent to a window from the group's first row to the previous row, but avoids sorting a whole
    group in one task. Groups are split into blocks of ``2 ** block_bits`` positions, and each block is
    seeded with an extra row holding the aggregate of all earlier blocks.

    ``position`` must be an integer that is unique within its group. ``aggregates`` maps each new column
    to ``F.sum``, ``F.min`` or ``F.max`` and its argument. The new columns are null on a group's first row.
    """

    def build_window_aggs(
        partition_cols: list[str], order_col: str
    ) -> dict[str, Column]:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return {
            name: agg_func(name).over(window)
            for name, (agg_func, _) in aggregates.items()
        }

    block_rows = rows.withColumns(
        {
            "_position": position,
            "_block": F.shiftright(position.cast("long"), block_bits),
        }
        | {name: value for name, (_, value) in aggregates.items()}
    )
    seed_rows = (
        block_rows.groupBy(*group, "_block")
        .agg(
            *[agg_func(name).alias(name) for name, (agg_func, _) in aggregates.items()]
        )
        .withColumns(build_window_aggs(list(group), "_block"))
        .dropna(how="all", subset=list(aggregates))
    )
    return (
        block_rows.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(build_window_aggs([*group, "_block"], "_position"))
        .where(F.col("_position").isNotNull())
        .drop("_position", "_block")
    )


def compute_exact_medians(
    rows: DataFrame, group: Sequence[str], value_col: str, block_bits: int = BLOCK_BITS
) -> DataFrame:
    """Compute the exact ``median`` of an integer column per group, without holding a group in memory."""
    value_counts = rows.groupBy(*group, value_col).agg(F.count("*").alias("ties"))
    cumulative_counts = with_preceding_aggregates(
        value_counts,
        group,
        F.col(value_col),
        {"below": (F.sum, F.col("ties"))},
        block_bits,
    )
    return (
        cumulative_counts.fillna({"below": 0})
        .join(
            value_counts.groupBy(*group).agg(F.sum("ties").alias("size")), list(group)
        )
        .where("size BETWEEN 2 * below AND 2 * (below + ties)")
        .groupBy(*group)
        .agg(F.avg(value_col).alias("median"))
    )
