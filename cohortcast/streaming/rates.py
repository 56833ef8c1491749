"""Streaming jobs that process rate edits."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cohortcast.domain import MIGRATION_RATES, RATE_KEY, RATE_VERSION, VERSION_YEAR
from cohortcast.operators.edits import get_current_and_null_key_rows, has_complete_key
from cohortcast.operators.rates import VERSION_COLUMNS, only, get_versions_by_year
from cohortcast.operators.revisions import large_revisions
from cohortcast.operators.scenarios import get_runnable_scenarios
from cohortcast.operators.skew import fan_out
from cohortcast.sources.inputs import Inputs, Source
from cohortcast.sources.results import ResultStore
from cohortcast.sources.workspace import cached
from cohortcast.streaming.feeds import (
    count_distinct_row_ids,
    maintain_summary_table,
    build_batch_writer,
    period_start,
    replay,
)

# An edit raises an alert when it changes a rate by more than this fraction of its previous value.
ALERT_TOLERANCE = 0.1


def keep_migration_rates(edits: DataFrame, store: ResultStore) -> DataStreamWriter:
    """Upsert edits into ``current_migration_rates``, or ``keyless_migration_rates`` if their key is incomplete.

    The streaming state holds the latest edit per key, so each micro-batch writes only the affected keys.
    """
    key_columns = ["migration_rate_id", "yr", "age", "race", "sex"]

    def upsert_batch(batch_df: DataFrame) -> None:
        with cached(batch_df) as rates:
            store.table("current_migration_rates").replace(
                rates.where(has_complete_key(key_columns)), key_columns
            )
            store.table("keyless_migration_rates").replace(
                rates.where(~has_complete_key(key_columns)), ["row_id"]
            )

    changes = get_current_and_null_key_rows(
        edits, key_columns, [*MIGRATION_RATES, "loaded_at"]
    )
    return build_batch_writer(
        changes,
        store,
        ["current_migration_rates", "keyless_migration_rates"],
        upsert_batch,
    )


def keep_rate_alerts(edits: DataFrame, store: ResultStore) -> DataStreamWriter:
    """Maintain ``rate_alerts``. A late-arriving edit can add, update or retract the alerts for its key."""
    valid_edits = edits.where(has_complete_key(RATE_KEY))
    compute_alerts = partial(large_revisions, tolerance=ALERT_TOLERANCE)
    return maintain_summary_table(
        valid_edits,
        store,
        compute_alerts,
        table="rate_alerts",
        history="rate_edits",
        group=VERSION_YEAR,
    )


def keep_scenario_impact(
    edits: DataFrame, store: ResultStore, scenarios: DataFrame
) -> DataStreamWriter:
    """Maintain ``scenario_impact`` for a static table of runnable scenarios.

    Edit counts are pre-aggregated by version, year and day, then joined to the scenarios that use each version.
    """
    version_columns = only(VERSION_COLUMNS, "BIRTH", "DEATH", "HOUSEHOLDER")
    key_columns = ["dem_id", "day_start", "rate_type"]

    def compute_impact(edit_counts: DataFrame) -> DataFrame:
        latest_counts = edit_counts.groupBy(*VERSION_YEAR, "day_start", "word").agg(
            F.max("row_count").alias("edits")
        )
        daily_counts = latest_counts.groupBy(*VERSION_YEAR, "day_start").agg(
            F.sum("edits").alias("edits")
        )
        affected_scenarios = fan_out(
            daily_counts, get_versions_by_year(scenarios, version_columns), VERSION_YEAR
        )
        return affected_scenarios.groupBy(*key_columns).agg(
            F.sum("edits").alias("edits"), F.min("yr").alias("first_yr")
        )

    valid_edits = edits.where(
        has_complete_key(RATE_KEY) & F.col("rate_type").isin(*version_columns)
    )
    edit_counts = count_distinct_row_ids(
        valid_edits, [*VERSION_YEAR, period_start("1 day").alias("day_start")]
    )
    group_columns = [*RATE_VERSION, "day_start"]
    return maintain_summary_table(
        edit_counts,
        store,
        compute_impact,
        table="scenario_impact",
        history="daily_rate_edits",
        group=group_columns,
        key=key_columns,
    )


def stream_current_migration_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Return the current migration rates from a stream with late, duplicate and out-of-order edits."""
    store = replay(
        keep_migration_rates, ["migration_rates"], Inputs.open(spark, source)
    )
    return store.read("current_migration_rates")


def stream_rate_revision_alerts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the edits that changed a rate by more than 10%, set it to null or replaced a null."""
    return replay(keep_rate_alerts, ["cohort_rates"], Inputs.open(spark, source)).read(
        "rate_alerts"
    )


def stream_scenario_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Count the birth, death and householder rate edits affecting each scenario, by UTC day."""
    inputs = Inputs.open(spark, source)
    job = partial(keep_scenario_impact, scenarios=get_runnable_scenarios(inputs))
    return replay(job, ["cohort_rates"], inputs).read("scenario_impact")
