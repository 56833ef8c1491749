"""Backtests of forecasts against subsequently observed population counts.

Observed counts and base populations differ in level by a few percent, which should not count as forecast error.
The ``actual`` population is therefore the launch-year population scaled by the growth in the observed counts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortcast.domain import RUN_REGION, SCENARIO_REGION
from cohortcast.models.paths import Uncertainty
from cohortcast.operators.scenarios import get_runnable_scenarios, get_scenario_cells
from cohortcast.operators.skew import prepare_for_skew_join
from cohortcast.operators.stored_runs import aggregate_cell_totals
from cohortcast.plans import forecasts
from cohortcast.sources.inputs import Inputs, Source


def forecast_backtest(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each stored run's bias and error by forecast horizon, along with the error of a no-change baseline."""
    inputs = Inputs.open(spark, source)
    launch = F.min(F.struct("yr", "persons")).over(Window.partitionBy(*RUN_REGION))
    backtest_df = _join_actuals(
        aggregate_cell_totals(inputs.stored_cells()).withColumn("launch", launch),
        inputs,
    )
    return _aggregate_means(
        backtest_df,
        ["run_id", "horizon"],
        mean_error="persons / actual - 1",
        mean_abs_error="abs(persons / actual - 1)",
        no_change_error="abs(launch.persons / actual - 1)",
    )


def interval_coverage(
    spark: SparkSession, source: Source, uncertainty: Uncertainty | None = None
) -> DataFrame:
    """Compute the empirical coverage of the 50% and 90% prediction intervals by forecast horizon."""
    inputs = Inputs.open(spark, source)
    base_totals = aggregate_cell_totals(
        get_scenario_cells(inputs, get_runnable_scenarios(inputs)),
        [*SCENARIO_REGION, "start_yr"],
    )
    launch_populations = base_totals.selectExpr(
        *SCENARIO_REGION, "struct(start_yr - 1 AS yr, persons) AS launch"
    )
    intervals = forecasts.probabilistic_forecast(spark, inputs, uncertainty).where(
        "baseline IS NOT NULL"
    )
    return _aggregate_means(
        _join_actuals(intervals.join(launch_populations, SCENARIO_REGION), inputs),
        ["horizon"],
        within_50="int(actual BETWEEN p25 AND p75)",
        within_90="int(actual BETWEEN p05 AND p95)",
        below_90="int(actual < p05)",
        width_90="(p95 - p05) / actual",
    )


def _join_actuals(forecast_df: DataFrame, inputs: Inputs) -> DataFrame:
    """Add ``horizon`` and ``actual``, keeping post-launch years with observed counts for both that year and ``launch``."""
    counts_by_region = (
        inputs.observed_counts().where("population > 0").groupBy("region_id")
    )
    observed_df = prepare_for_skew_join(
        counts_by_region.agg(
            F.expr("map_from_entries(collect_list((yr, population))) AS counted")
        )
    )
    actual = F.expr("launch.persons * (counted[yr] / counted[launch.yr])")
    joined_df = forecast_df.join(observed_df, "region_id").withColumns(
        {"horizon": F.expr("yr - launch.yr"), "actual": actual}
    )
    return joined_df.where("horizon > 0 AND actual > 0")


def _aggregate_means(df: DataFrame, key: Sequence[str], **metrics: str) -> DataFrame:
    means = [F.expr(f"avg({expr}) AS {name}") for name, expr in metrics.items()]
    return df.groupBy(*key).agg(F.count("*").alias("pairs"), *means)
