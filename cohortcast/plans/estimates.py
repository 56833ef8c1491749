"""Approximate aggregations and models fitted to rates and populations."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortcast.domain import (
    BASE_REGION,
    CELL,
    COHORT,
    RATE_VERSION,
    RUN_REGION,
    RUN_REGION_YEAR,
    TOP_AGE,
)
from cohortcast.functions.arithmetic import total
from cohortcast.functions.components import is_household, is_mobile
from cohortcast.models import mortality, schedules
from cohortcast.models.clusters import cluster_profiles
from cohortcast.models.credibility import predict_held_out
from cohortcast.models.neighbours import nearest_profiles
from cohortcast.models.profiles import age_profiles
from cohortcast.operators.edits import has_complete_key
from cohortcast.operators.rates import VERSION_COLUMNS, only, get_scenario_rates
from cohortcast.operators.scenarios import get_runnable_scenarios
from cohortcast.operators.stored_runs import exposure_edits, get_flows_with_exposure
from cohortcast.sources.inputs import Inputs, Source
from cohortcast.sources.workspace import materialize

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# A sketch of 2 ** 14 hashes estimates distinct counts with a standard error of 0.8%.
SKETCH_BITS = 14


def _approx_quantile_columns(column: str) -> list[Column]:
    estimates = F.percentile_approx(column, list(QUANTILES.values()), QUANTILE_ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(QUANTILES)]


def approx_rate_bands(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate quantiles of each rate by age and sex across all versions, as a baseline for new versions."""
    rates = (
        Inputs.open(spark, source)
        .cohort_rates(together=RATE_VERSION)
        .where(F.col("rate").isNotNull())
    )
    return rates.groupBy("rate_type", "age", "sex").agg(
        F.count("*").alias("rate_count"), *_approx_quantile_columns("rate")
    )


def approx_cohort_change_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate quantiles of the year-over-year size ratio of mobile cohorts across all stored runs and regions."""
    birth_year = F.col("yr").cast("long") - F.col("age")
    cohort_window = Window.partitionBy(
        *RUN_REGION, "race_ethn", "sex", birth_year
    ).orderBy("age")
    return (
        Inputs.open(spark, source)
        .stored_cells()
        .where(
            is_mobile()
            & F.col("age").between(0, TOP_AGE - 1)
            & F.col("persons").isNotNull()
        )
        .withColumns(
            {
                f"last_{name}": F.lag(name).over(cohort_window)
                for name in ("age", "persons")
            }
        )
        .where("last_age + 1 = age AND last_persons > 0")
        .withColumn("ratio", F.try_divide("persons", "last_persons"))
        .groupBy("age", "sex")
        .agg(F.count("*").alias("pairs"), *_approx_quantile_columns("ratio"))
    )


def approx_archive_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the distinct count of regional cells in stored runs, per year and overall (null ``yr``)."""
    cells = (
        Inputs.open(spark, source).raw("run_population").where(has_complete_key(CELL))
    )
    # A theta sketch retains the smallest hashes, so it is unaffected by duplicates and row order.
    sketch = F.theta_sketch_agg(F.xxhash64("region_id", *CELL), SKETCH_BITS)
    yearly_sketches = cells.groupBy("yr").agg(
        F.count("*").alias("row_count"), sketch.alias("sketch")
    )
    aggregates = [
        total("row_count").alias("row_count"),
        F.theta_sketch_estimate(F.theta_union_agg("sketch", SKETCH_BITS)).alias(
            "distinct_cells"
        ),
    ]
    return (
        yearly_sketches.groupBy("yr")
        .agg(*aggregates)
        .unionByName(yearly_sketches.agg(*aggregates), allowMissingColumns=True)
    )


def life_table(spark: SparkSession, source: Source) -> DataFrame:
    """Life tables of every death rate version, year, race and sex."""
    return mortality.life_tables(Inputs.open(spark, source).cohort_rates("DEATH"))


def intrinsic_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the long-run annual growth implied by each scenario's fertility and mortality, without migration."""
    inputs = Inputs.open(spark, source)
    rates = get_scenario_rates(
        inputs, get_runnable_scenarios(inputs), only(VERSION_COLUMNS, "BIRTH", "DEATH")
    )
    return mortality.stable_growth(
        rates.where(F.col("sex") == "F"), ["dem_id", "yr", "race_ethn"]
    )


def mortality_trend_fit(spark: SparkSession, source: Source) -> DataFrame:
    """Fit each cohort's annual mortality trend and extrapolate its death rate to 2050."""
    return mortality.fit_trends(Inputs.open(spark, source).cohort_rates("DEATH"))


def mortality_factor_model(spark: SparkSession, source: Source) -> DataFrame:
    """Smooth death rates with a Lee-Carter model (one time index with age loadings) per version, race and sex."""
    return mortality.fit_lee_carter(Inputs.open(spark, source).cohort_rates("DEATH"))


def old_age_mortality_fit(spark: SparkSession, source: Source) -> DataFrame:
    """Fit the increase in mortality from age 70 and estimate the rate for the open-ended top age group."""
    return mortality.fit_old_ages(Inputs.open(spark, source).cohort_rates("DEATH"))


def migration_schedule_fit(spark: SparkSession, source: Source) -> DataFrame:
    """Fit an age curve to each migration schedule and return its peaks, parameters, fit metrics and fitted rates."""
    fits = schedules.fit_schedules(Inputs.open(spark, source).migration_rates())
    peak_ages = [
        schedules.peak_age(peak).alias(f"{peak}_peak_age")
        for peak in ("career", "retirement")
    ]
    return fits.select(
        *schedules.SCHEDULE_KEY,
        "age_count",
        *peak_ages,
        *schedules.PARAMETERS,
        *schedules.FIT_METRICS,
        "fitted",
    )


def smoothed_migration_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Return input and fitted migration rates by age, including fitted values for ages with no input rate."""
    fits = schedules.fit_schedules(Inputs.open(spark, source).migration_rates())
    rates_by_age = fits.select(
        *schedules.SCHEDULE_KEY,
        "status",
        "fitted",
        F.posexplode("rates").alias("age", "rate"),
    )
    return rates_by_age.select(
        *schedules.SCHEDULE_KEY,
        "age",
        "rate",
        F.get("fitted", "age").alias("fitted_rate"),
        "status",
    )


def region_age_clusters(
    spark: SparkSession, source: Source, num_clusters: int = 5
) -> DataFrame:
    """Cluster regional base populations by age structure."""
    clustered = cluster_profiles(
        age_profiles(Inputs.open(spark, source).base_cells()), num_clusters
    )
    return clustered.select(*BASE_REGION, "persons", "cluster_no", "distance")


def similar_regions(
    spark: SparkSession, source: Source, num_neighbours: int = 5
) -> DataFrame:
    """Find each base population's nearest neighbours by age profile in other regions, to reuse their assumptions."""
    neighbours = nearest_profiles(
        age_profiles(Inputs.open(spark, source).base_cells()), num_neighbours
    )
    return neighbours.select(
        *BASE_REGION, "place", "neighbour_base_id", "neighbour_region_id", "distance"
    )


def out_migration_model(spark: SparkSession, source: Source) -> DataFrame:
    """Predict domestic out-migration for the last year of each run and region, training on earlier years."""
    inputs = Inputs.open(spark, source)
    examples = (
        get_flows_with_exposure(
            exposure_edits(inputs.raw("run_population"), inputs.raw("run_flows"))
        )
        .where("mig_dout >= 0 AND exposure > 0")
        .select(
            *RUN_REGION_YEAR, *COHORT, "exposure", F.col("mig_dout").alias("actual")
        )
        .withColumn(
            "held_out", F.col("yr") == F.max("yr").over(Window.partitionBy(*RUN_REGION))
        )
    )
    examples = materialize(examples, "examples")
    predictions = predict_held_out(
        examples, levels=[["age"], COHORT], factors=[["region_id"]], year="yr"
    )
    return predictions.select(
        *RUN_REGION_YEAR, *COHORT, "exposure", "actual", "predicted"
    )


def household_formation_model(spark: SparkSession, source: Source) -> DataFrame:
    """Predict household counts for each version's highest region id, training on the other regions."""
    cells = Inputs.open(spark, source).base_cells()
    examples = materialize(
        cells.where(
            is_household() & F.expr("persons > 0 AND households BETWEEN 0 AND persons")
        ).select(
            *BASE_REGION,
            *COHORT,
            "mildep",
            F.col("persons").alias("exposure"),
            F.col("households").alias("actual"),
        ),
        "examples",
    )
    last_regions = examples.groupBy("base_population_id").agg(
        F.max("region_id").alias("region_id")
    )
    held_out_regions = last_regions.select(
        "region_id", F.lit(True).alias("held_out")
    ).distinct()
    predictions = predict_held_out(
        examples.join(held_out_regions, "region_id", "left").fillna(
            {"held_out": False}
        ),
        levels=[["age"], ["age", "sex"], COHORT],
        factors=[["mildep"]],
    )
    return predictions.select(
        *BASE_REGION,
        *COHORT,
        "mildep",
        F.col("exposure").alias("persons"),
        "actual",
        "predicted",
    )
