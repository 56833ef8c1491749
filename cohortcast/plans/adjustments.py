"""Queries that adjust runs and scenarios to state figures and current rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.domain import CELL, COHORT, RUN_REGION_YEAR, SCENARIO_REGION
from cohortcast.functions.arithmetic import total
from cohortcast.functions.bands import MAX_BANDED_AGE, WORK_BANDS, persons_by_work_band
from cohortcast.functions.components import households, is_household, is_mobile
from cohortcast.operators import controls
from cohortcast.operators.rates import (
    MIGRATION,
    VERSION_COLUMNS,
    get_first_year_cells,
    only,
)
from cohortcast.operators.scenarios import get_runnable_scenarios
from cohortcast.operators.skew import broadcast_if_small
from cohortcast.sources.inputs import Inputs, Source


def control_to_state_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Scale stored cells to integer counts that sum exactly to the state's population control totals."""
    inputs = Inputs.open(spark, source)
    targets = inputs.state_figure("population", "target").withColumn(
        "target", F.rint("target").cast("long")
    )
    cells = (
        inputs.stored_cells()
        .where("persons > 0")
        .join(targets.where("target > 0"), ["region_id", "yr"])
    )
    return controls.apportion(cells).select(
        *RUN_REGION_YEAR, *CELL, "persons", "controlled"
    )


def raked_population(
    spark: SparkSession, source: Source, passes: int = 10
) -> DataFrame:
    """Rake each run's population by region and work band to the state's totals and the run's age distribution."""
    inputs = Inputs.open(spark, source)
    regions = (
        inputs.stored_cells()
        .where((F.col("persons") > 0) & F.col("age").between(0, MAX_BANDED_AGE))
        .groupBy(*RUN_REGION_YEAR)
        .agg(persons_by_work_band().alias("persons"))
        .join(
            inputs.state_figure("population", "target").where("target > 0"),
            ["region_id", "yr"],
        )
    )
    bands = F.arrays_zip(F.lit(WORK_BANDS).alias("age_cat"), "persons", "fitted")
    raked_df = controls.rake(regions, ["run_id", "yr"], len(WORK_BANDS), passes)
    return raked_df.select("run_id", "yr", "region_id", F.inline(bands)).where(
        F.col("persons").isNotNull()
    )


def migration_calibration(spark: SparkSession, source: Source) -> DataFrame:
    """Solve for the domestic in-migration factor at which first-year net migration reaches the state's figure."""
    inputs = Inputs.open(spark, source)
    cells = get_first_year_cells(
        inputs, get_runnable_scenarios(inputs), only(VERSION_COLUMNS, MIGRATION)
    )
    targets = inputs.state_figure("net_migration", "target").where(
        F.col("target").isNotNull()
    )
    calibrated_df = controls.calibrate_in_migration(cells.where(is_mobile()), targets)
    return calibrated_df.select(
        *SCENARIO_REGION, "target", "factor", "net_migration", "reached"
    )


def households_restated(spark: SparkSession, source: Source) -> DataFrame:
    """Recompute households and average household size for stored runs using current householder rates."""
    inputs = Inputs.open(spark, source)
    versions = inputs.raw("dem_scenarios").select(
        "dem_id", F.col("householder_rate_id").alias("rate_version")
    )
    runs = (
        inputs.raw("model_runs")
        .join(versions, "dem_id")
        .select("run_id", "rate_version")
    )
    return (
        inputs.stored_cells()
        .join(broadcast_if_small(runs), "run_id")
        .join(
            inputs.cohort_rates("HOUSEHOLDER"), ["rate_version", "yr", *COHORT], "left"
        )
        .groupBy(*RUN_REGION_YEAR)
        .agg(
            total(households("persons", "rate").cast("long")).alias("households"),
            total("households").alias("stored_households"),
            total(F.when(is_household(), F.col("persons"))).alias("hhp_persons"),
        )
        .withColumn("household_size", F.try_divide("hhp_persons", "households"))
    )
