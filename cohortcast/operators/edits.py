"""Deduplicate feed tables, which are edit logs: for each key, the row with the highest ``row_id`` is current.

Deduplication uses an aggregation rather than a ranking window. Partial aggregation collapses duplicates
and corrections before the shuffle, so even a key with a billion edits emits only one row per task.

That shuffle scatters adjacent rows, which then compress poorly. So when a row count shows that no
key group is skewed, the largest tables are repartitioned by group instead.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.session import ensure_min_scan_partitions, ensure_min_shuffle_partitions

# Skew threshold: the maximum number of edits from one group to send to a single task.
GROUP_EDITS = 1_000_000
# Target number of edits per task across all its groups, since the task holds them in hash tables.
TASK_EDITS = 250_000
# Approximate maximum number of edits that a scan task reads and buffers until the shuffle.
SCAN_EDITS = 1_000_000


def has_complete_key(key: Sequence[str]) -> Column:
    """Return a condition that is true when all ``key`` columns are non-null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in key))


def latest(value: str, name: str | None = None, among: str = "true") -> Column:
    """Return the latest edit's ``value``, even if null, from the rows matching the SQL condition ``among``."""
    return F.expr(f"max_by({value}, if({among}, row_id, NULL)) AS {name or value}")


def current_rows(
    edits: DataFrame, key: Sequence[str], values: Sequence[str], *more: Column
) -> DataFrame:
    """Deduplicate to one row per non-null key, with its latest ``values`` and any extra aggregates in ``more``.

    Each value is aggregated separately, because a struct would force a sort-based aggregation.
    """
    return (
        edits.where(has_complete_key(key))
        .groupBy(*key)
        .agg(*map(latest, values), *more)
    )


def get_range_partitioned_current_rows(
    edits: DataFrame, group: Sequence[str], key: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Return ``current_rows`` range-partitioned by ``group``, a subset of the key."""
    _, max_group_size = _count_edits(edits, group)
    if max_group_size > GROUP_EDITS:
        return current_rows(edits, key, values).repartitionByRange(*group)
    return current_rows(edits.repartitionByRange(*group), key, values)


def repartition_unless_skewed(edits: DataFrame, group: Sequence[str]) -> DataFrame:
    """Repartition edits by ``group``, so that deduplicating and aggregating them needs no further shuffle.

    If any group is too large, the edits are returned unchanged and partial aggregation reduces them first.
    Partitions are sized by row count, since the compressed size that Spark uses is a poor proxy for memory.
    """
    total_count, max_group_size = _count_edits(edits, group)
    ensure_min_scan_partitions(edits.sparkSession, math.ceil(total_count / SCAN_EDITS))
    if max_group_size > GROUP_EDITS:
        ensure_min_shuffle_partitions(
            edits.sparkSession, math.ceil(total_count / TASK_EDITS)
        )
        return edits
    if total_count <= TASK_EDITS:
        return edits.repartition(*group)
    parallelism = edits.sparkSession.sparkContext.defaultParallelism
    return edits.repartition(
        max(math.ceil(total_count / TASK_EDITS), parallelism), *group
    )


def _count_edits(edits: DataFrame, group: Sequence[str]) -> tuple[int, int]:
    """Return the total number of edits and the size of the largest group."""
    total_count, max_group_size = (
        edits.groupBy(*group).count().agg(F.sum("count"), F.max("count")).first()
    )
    return total_count or 0, max_group_size or 0


def get_current_and_null_key_rows(
    edits: DataFrame, key: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Return, in one pass, the current rows and the edits with a null key column, deduplicated by ``row_id``.

    ``keyless_row_id`` is null for current rows. Also supports streaming DataFrames.
    """
    null_key_row_id = F.when(~has_complete_key(key), F.col("row_id")).alias(
        "keyless_row_id"
    )
    return edits.groupBy(*key, null_key_row_id).agg(
        F.max("row_id").alias("row_id"), *map(latest, values)
    )
