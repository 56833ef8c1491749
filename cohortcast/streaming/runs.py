"""Streaming jobs that process the cells and flows exported by runs."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cohortcast.domain import CELL, COHORT, RUN_REGION_YEAR
from cohortcast.functions.arithmetic import total
from cohortcast.operators.edits import current_rows, has_complete_key
from cohortcast.operators.stored_runs import (
    EXPOSURE_FLOW_COLUMNS,
    aggregate_cell_totals,
    exposure_edits,
    get_flows_with_exposure,
)
from cohortcast.sources.inputs import Inputs, Source
from cohortcast.sources.results import ResultStore
from cohortcast.streaming.feeds import (
    count_distinct_row_ids,
    maintain_summary_table,
    period_start,
    replay,
)

# A session ends when the gap between a run's consecutive rows exceeds this duration.
SESSION_GAP = timedelta(minutes=30)
RUN_PERIOD_KEY = ["run_id", "period_start"]


def keep_run_totals(cell_edits: DataFrame, store: ResultStore) -> DataStreamWriter:
    """Maintain ``run_totals``. A correction or a re-exported year retracts the values it supersedes."""
    return maintain_summary_table(
        cell_edits.where(has_complete_key(CELL)),
        store,
        lambda edits: aggregate_cell_totals(_get_current_cells(edits)),
        table="run_totals",
        history="cell_edits",
        group=RUN_REGION_YEAR,
        collapse=_get_current_cells,
    )


def keep_flow_rates(
    cell_edits: DataFrame, flow_edits: DataFrame, store: ResultStore
) -> DataStreamWriter:
    """Maintain ``flow_rates``. Either side of the join may arrive first, be arbitrarily late or be corrected."""
    key_columns = [*RUN_REGION_YEAR, *COHORT, "is_flow"]
    value_columns = ["row_id", "persons", *EXPOSURE_FLOW_COLUMNS]
    return maintain_summary_table(
        exposure_edits(cell_edits, flow_edits),
        store,
        _compute_flow_rates,
        table="flow_rates",
        history="exposure_edits",
        group=RUN_REGION_YEAR,
        collapse=partial(current_rows, key=key_columns, values=value_columns),
    )


def keep_export_progress(cell_edits: DataFrame, store: ResultStore) -> DataStreamWriter:
    """Maintain ``export_progress``, the distinct row count per run and UTC hour."""
    return maintain_summary_table(
        _count_deliveries(cell_edits, timedelta(hours=1)),
        store,
        lambda deliveries: _aggregate_by_period(deliveries).withColumnRenamed(
            "period_start", "hour_start"
        ),
        table="export_progress",
        history="hourly_deliveries",
        group=RUN_PERIOD_KEY,
        key=["run_id", "hour_start"],
    )


def keep_export_sessions(cell_edits: DataFrame, store: ResultStore) -> DataStreamWriter:
    """Maintain ``export_sessions``.

    Rows are pre-aggregated into tumbling windows as long as the session gap, so no window spans two sessions.
    Each micro-batch then sessionizes the windows of the affected runs. This lets a late row merge two
    sessions, and reduces a run of any size to a few dozen windows per day.
    """
    window_counts = _count_deliveries(cell_edits, SESSION_GAP)
    return maintain_summary_table(
        window_counts,
        store,
        _sessionize,
        table="export_sessions",
        history="slot_deliveries",
        group=["run_id"],
    )


def _get_current_cells(edits: DataFrame) -> DataFrame:
    return current_rows(
        edits, [*RUN_REGION_YEAR, *CELL], ["row_id", "persons", "households"]
    )


def _compute_flow_rates(edits: DataFrame) -> DataFrame:
    """Compute per-person death and out-migration rates over cohorts that have both a flow and a cell."""
    return (
        get_flows_with_exposure(edits)
        .groupBy(*RUN_REGION_YEAR)
        .agg(
            F.count("*").alias("cohorts"),
            total("exposure").alias("exposure"),
            total("deaths").alias("deaths"),
            (total("mig_dout") + total("mig_fout")).alias("leavers"),
        )
        .withColumn("death_rate", F.try_divide("deaths", "exposure"))
        .withColumn("leaving_rate", F.try_divide("leavers", "exposure"))
    )


def _min_max_aggregates() -> list[Column]:
    min_aggregates = [F.min(name).alias(name) for name in ("first_at", "first_yr")]
    return min_aggregates + [F.max(name).alias(name) for name in ("last_at", "last_yr")]


def _count_deliveries(cell_edits: DataFrame, period: timedelta) -> DataFrame:
    loaded_at, yr = F.col("loaded_at"), F.col("yr")
    edits_with_bounds = cell_edits.withColumns(
        {"first_at": loaded_at, "last_at": loaded_at, "first_yr": yr, "last_yr": yr}
    )
    return count_distinct_row_ids(
        edits_with_bounds,
        ["run_id", period_start(f"{period.seconds} seconds").alias("period_start")],
        *_min_max_aggregates(),
    )


def _aggregate_by_period(deliveries: DataFrame) -> DataFrame:
    """Sum row counts by run and period. The count per ``word`` never decreases, so its maximum is its latest value."""
    latest_counts = deliveries.groupBy(*RUN_PERIOD_KEY, "word").agg(
        F.max("row_count").alias("row_count"), *_min_max_aggregates()
    )
    return latest_counts.groupBy(*RUN_PERIOD_KEY).agg(
        F.sum("row_count").alias("row_count"), *_min_max_aggregates()
    )


def _sessionize(deliveries: DataFrame) -> DataFrame:
    """Aggregate each run's time windows into sessions, numbered by a running count of gaps over ``SESSION_GAP``."""
    run_window = Window.partitionBy("run_id").orderBy("period_start")
    gap_micros = F.unix_micros("first_at") - F.unix_micros(
        F.lag("last_at").over(run_window)
    )
    return (
        _aggregate_by_period(deliveries)
        .withColumn("resumes", gap_micros > SESSION_GAP // timedelta(microseconds=1))
        .withColumn("session", F.count_if("resumes").over(run_window))
        .groupBy("run_id", "session")
        .agg(F.sum("row_count").alias("row_count"), *_min_max_aggregates())
    )


def stream_run_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return population and household totals, updated as runs export, correct and re-export their cells."""
    return replay(keep_run_totals, ["run_population"], Inputs.open(spark, source)).read(
        "run_totals"
    )


def stream_flow_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Return streaming death and out-migration rates: each year's flows divided by the previous year's population."""
    store = replay(
        keep_flow_rates, ["run_population", "run_flows"], Inputs.open(spark, source)
    )
    return store.read("flow_rates")


def stream_export_progress(spark: SparkSession, source: Source) -> DataFrame:
    """Return the exported row count and year range per run and hour."""
    store = replay(keep_export_progress, ["run_population"], Inputs.open(spark, source))
    return store.read("export_progress")


def stream_export_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Return each run's export sessions. Multiple sessions suggest a stall or a restart."""
    store = replay(keep_export_sessions, ["run_population"], Inputs.open(spark, source))
    return store.read("export_sessions")
