"""Change detection across versions, runs and successive edits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.domain import RATE_KEY, VERSION_YEAR
from cohortcast.functions.arithmetic import or_zero
from cohortcast.operators.edits import has_complete_key, latest
from cohortcast.operators.reshape import stack_columns
from cohortcast.operators.skew import broadcast_if_small, with_preceding_aggregates
from cohortcast.sources.workspace import materialize

# Timestamps are in microseconds, so a block of 2 ** 32 spans a little over an hour.
TIME_BLOCK_BITS = 32


def join_previous_version(
    edits: DataFrame,
    series_cols: Sequence[str],
    version_col: str,
    item_cols: Sequence[str],
    value_col: str,
) -> DataFrame:
    """Join the current items of each version to those of the ``previous`` version in its series.

    ``in_new`` and ``in_old`` flag which side has the item, and ``new`` and ``old`` hold its values.
    Each edit is emitted once as new and once as old, so a single aggregation both deduplicates
    the two sides and joins them.
    """
    keyed_edits = edits.where(has_complete_key([*series_cols, version_col, *item_cols]))
    versions = materialize(
        keyed_edits.select(*series_cols, version_col).distinct(), "versions"
    )
    version_pairs = (
        with_preceding_aggregates(
            versions,
            series_cols,
            F.col(version_col),
            {"previous": (F.max, F.col(version_col))},
        )
        .where(F.col("previous").isNotNull())
        .select(
            *series_cols,
            version_col,
            "previous",
            stack_columns("side", "source", {"new": version_col, "old": "previous"}),
        )
    )
    return (
        keyed_edits.withColumnRenamed(version_col, "source")
        .join(materialize(version_pairs, "version-pairs"), [*series_cols, "source"])
        .groupBy(*series_cols, version_col, "previous", *item_cols)
        .agg(
            F.expr("bool_or(side = 'new') AS in_new"),
            F.expr("bool_or(side = 'old') AS in_old"),
            latest(value_col, "new", among="side = 'new'"),
            latest(value_col, "old", among="side = 'old'"),
        )
    )


def large_revisions(edits: DataFrame, tolerance: float) -> DataFrame:
    """Return edits that change a rate to or from null, or by more than the relative ``tolerance``."""
    previous_edit_agg = {"old": (F.max, F.struct("row_id", "rate"))}
    old_rate = F.col("old.rate")
    new_rate = F.col("rate")
    revised_keys = materialize(
        edits.groupBy(*RATE_KEY).agg(_is_revised()).where("revised"), "revised-keys"
    )
    return (
        with_preceding_aggregates(
            _get_revised_key_edits(revised_keys, edits, F.col("rate")),
            RATE_KEY,
            F.col("row_id"),
            previous_edit_agg,
        )
        .where(F.col("old").isNotNull())
        .where(
            (old_rate.isNull() != new_rate.isNull())
            | (F.abs(new_rate - old_rate) > tolerance * F.abs(old_rate))
        )
        .select(
            "row_id", *RATE_KEY, old_rate.alias("old_rate"), new_rate.alias("new_rate")
        )
    )


def build_rate_history(edits: DataFrame, values: Sequence[str]) -> DataFrame:
    """Build a change log for each rate version and year, as deltas at each load timestamp (``at``).

    ``known`` counts the keys loaded for the first time. ``outdated`` is the change in the number of
    keys whose rates at that time differed from the current rates.
    """
    key_summary = edits.groupBy(*RATE_KEY).agg(
        F.min("loaded_at").alias("at"),
        _is_revised(),
        F.struct(*map(latest, values)).alias("today"),
    )
    key_summary = materialize(
        key_summary.withColumn("today", F.when(F.col("revised"), F.col("today"))),
        "rate-keys",
    )
    first_loads = key_summary.select(*VERSION_YEAR, "at", F.lit(1).alias("known"))

    differs_from_current = F.expr(
        " OR ".join(f"NOT ({name} <=> today.{name})" for name in values)
    )
    revisions = _get_revised_key_edits(
        key_summary.where("revised"),
        edits,
        F.col("loaded_at"),
        differs_from_current.alias("differs"),
    )
    # An edit is effective from its own load time until the earliest load time of any later edit.
    row_id_desc = F.bitwise_not("row_id")
    outdated_deltas = (
        with_preceding_aggregates(
            revisions, RATE_KEY, row_id_desc, {"until": (F.min, F.col("loaded_at"))}
        )
        .where("differs AND loaded_at < until")
        .selectExpr(
            *VERSION_YEAR, "stack(2, loaded_at, 1, until, -1) AS (at, outdated)"
        )
    )
    return first_loads.unionByName(outdated_deltas, allowMissingColumns=True)


def count_changes_since(history: DataFrame, as_of_times: DataFrame) -> DataFrame:
    """Count the changes since each row of ``as_of_times`` (a version, year and timestamp ``at``).

    Adds ``rate_keys``, ``added_keys`` and ``changed_keys``. The timestamps are unioned with the history
    and looked up in its running totals, so the cost scales with runs plus edits, not with their product.
    """
    timeline = materialize(
        history.unionByName(
            as_of_times.select(*VERSION_YEAR, "at"), allowMissingColumns=True
        )
        .groupBy(*VERSION_YEAR, "at")
        .agg(F.sum("known").alias("known"), F.sum("outdated").alias("outdated")),
        "rate-timeline",
    )
    change_aggs = {
        "added_keys": (F.sum, F.col("known")),
        "changed_keys": (F.sum, -F.col("outdated")),
    }
    changes_since = with_preceding_aggregates(
        timeline, VERSION_YEAR, -F.unix_micros("at"), change_aggs, TIME_BLOCK_BITS
    )
    key_counts = timeline.groupBy(*VERSION_YEAR).agg(F.sum("known").alias("rate_keys"))
    return (
        as_of_times.join(changes_since, [*VERSION_YEAR, "at"], "left")
        .join(key_counts, VERSION_YEAR, "left")
        .select(
            *as_of_times.columns,
            *[or_zero(name).alias(name) for name in ("rate_keys", *change_aggs)],
        )
    )


def _is_revised() -> Column:
    return (F.min("row_id") < F.max("row_id")).alias("revised")


def _get_revised_key_edits(
    revised_keys: DataFrame, edits: DataFrame, *values: Column
) -> DataFrame:
    """Return the distinct edits for rate keys edited more than once (usually a small set)."""
    revised_edits = edits.join(broadcast_if_small(revised_keys), RATE_KEY)
    return materialize(
        revised_edits.select("row_id", *RATE_KEY, *values).distinct(), "revised-edits"
    )
