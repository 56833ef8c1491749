"""Queries that compare runs and rate versions with each other and with external figures."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortcast.domain import (
    CELL,
    COHORT,
    RATE_VERSION,
    RUN_REGION,
    RUN_REGION_YEAR,
    UNEARNED_INCOME,
)
from cohortcast.functions.arithmetic import or_zero
from cohortcast.operators.assumptions import Assumptions
from cohortcast.operators.civilians import population_by_band, read_civilian_cells
from cohortcast.operators.employment import economy_by_year
from cohortcast.operators.income import non_wage_income
from cohortcast.operators.revisions import join_previous_version
from cohortcast.operators.skew import compute_exact_medians
from cohortcast.operators.stored_runs import (
    TREND_MEASURES,
    join_external_figures,
    aggregate_cell_totals,
    compute_population_trend,
)
from cohortcast.sources.inputs import Inputs, Source
from cohortcast.sources.workspace import materialize

EMPLOYMENT_COMPARISON_MEASURES = [
    "labor_force",
    "unemployed",
    "work_force",
    "jobs_total",
    "avg_wage",
    "jobs_local_wages",
    "wf_outside_wages",
    "personal_income",
]


def compare_demographic(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each run's population, births, deaths and net migration with state and peer model figures."""
    inputs = Inputs.open(spark, source)
    trend = compute_population_trend(inputs.stored_cells(), inputs.stored_flows()).join(
        inputs.raw("model_runs"), "run_id"
    )
    state_figures = inputs.outside_figures("state").withColumnRenamed(
        "amount", "state_amount"
    )
    peer_figures = inputs.outside_figures("peer_dem").withColumnRenamed(
        "amount", "peer_amount"
    )
    return (
        join_external_figures(
            trend, "dem_id", TREND_MEASURES, state_figures, on=["region_id"]
        )
        .join(peer_figures, ["dem_id", "region_id", "yr", "measure_name"], "left")
        .select(
            *RUN_REGION_YEAR,
            "measure_name",
            "state_amount",
            "run_amount",
            "peer_amount"
        )
    )


def compare_income(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each run's six categories of unearned income with peer model figures."""
    inputs = Inputs.open(spark, source)
    income = non_wage_income(read_civilian_cells(inputs), Assumptions(inputs))
    return _join_peer_economic_figures(inputs, income, list(UNEARNED_INCOME.values()))


def compare_employment(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each run's labor force, jobs, wages and personal income with peer model figures."""
    inputs = Inputs.open(spark, source)
    yearly_df = economy_by_year(
        population_by_band(read_civilian_cells(inputs)), Assumptions(inputs)
    )
    return _join_peer_economic_figures(
        inputs, yearly_df.where("can_work"), EMPLOYMENT_COMPARISON_MEASURES
    )


def _join_peer_economic_figures(
    inputs: Inputs, yearly_df: DataFrame, measures: Sequence[str]
) -> DataFrame:
    peer_figures = inputs.outside_figures("peer_econ").withColumnRenamed(
        "amount", "peer_amount"
    )
    ratio = F.try_divide("run_amount", "peer_amount").alias("ratio")
    joined_df = join_external_figures(
        yearly_df, "econ_id", measures, peer_figures, on=["econ_id", "region_id"]
    )
    return joined_df.select(
        *RUN_REGION_YEAR, "measure_name", "peer_amount", "run_amount", ratio
    )


def forecast_gap_by_horizon(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize the relative gap between stored runs and the state's population figures by forecast horizon."""
    inputs = Inputs.open(spark, source)
    state_figures = inputs.state_figure("population", "state").where(F.col("state") > 0)
    relative_gap = (F.col("persons") - F.col("state")) / F.col("state")
    return (
        aggregate_cell_totals(inputs.stored_cells())
        .withColumn(
            "horizon", F.col("yr") - F.min("yr").over(Window.partitionBy(*RUN_REGION))
        )
        .join(state_figures, ["region_id", "yr"])
        .groupBy("horizon")
        .agg(
            F.count("*").alias("pairs"),
            F.avg(relative_gap).alias("mean_gap"),
            F.avg(F.abs(relative_gap)).alias("mean_abs_gap"),
            F.max(F.abs(relative_gap)).alias("max_abs_gap"),
        )
    )


def run_spread(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the minimum, median and maximum population across stored runs for each region and year."""
    key = ["region_id", "yr"]
    cells = Inputs.open(spark, source).stored_cells()
    totals = materialize(
        aggregate_cell_totals(cells).select(*RUN_REGION_YEAR, "persons"), "run-totals"
    )
    extremes = totals.groupBy(*key).agg(
        F.count("*").alias("run_count"),
        F.min("persons").alias("low"),
        F.max("persons").alias("high"),
        F.min_by("run_id", F.struct("persons", "run_id")).alias("low_run_id"),
        F.min_by("run_id", F.struct(-F.col("persons"), "run_id")).alias("high_run_id"),
    )
    spread = extremes.join(compute_exact_medians(totals, key, "persons"), key)
    return spread.select(
        *key, "run_count", "low", "median", "high", "low_run_id", "high_run_id"
    )


def run_difference(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize cell-level differences between each run and the previous run for the same region and year."""
    edits = Inputs.open(spark, source).raw("run_population")
    change = or_zero("new") - or_zero("old")
    return (
        join_previous_version(edits, ["region_id", "yr"], "run_id", CELL, "persons")
        .groupBy(*RUN_REGION_YEAR, F.col("previous").alias("previous_run_id"))
        .agg(
            F.count_if(~F.col("in_old")).alias("cells_added"),
            F.count_if(~F.col("in_new")).alias("cells_removed"),
            F.count_if(F.col("in_old") & F.col("in_new") & (change != 0)).alias(
                "cells_changed"
            ),
            F.sum(change).alias("net_change"),
            F.sum(F.abs(change)).alias("abs_change"),
        )
    )


def rate_version_diff(spark: SparkSession, source: Source) -> DataFrame:
    """Count the cohorts added, removed and changed in each rate version relative to the previous version."""
    edits = Inputs.open(spark, source).raw("cohort_rates")
    in_both = F.col("in_old") & F.col("in_new")
    is_unchanged = F.col("new").eqNullSafe(F.col("old"))
    return (
        join_previous_version(
            edits, ["rate_type"], "rate_version", ["yr", *COHORT], "rate"
        )
        .groupBy(*RATE_VERSION, "yr", F.col("previous").alias("previous_version"))
        .agg(
            F.count_if(~F.col("in_old")).alias("added"),
            F.count_if(~F.col("in_new")).alias("removed"),
            F.count_if(in_both & ~is_unchanged).alias("changed"),
            F.count_if(in_both & is_unchanged).alias("unchanged"),
            F.max(F.abs(F.col("new") - F.col("old"))).alias("max_change"),
        )
    )
