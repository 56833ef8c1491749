"""Reporting tables for charts of stored runs and rate versions."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortcast.domain import COHORT, FIRST_YEAR, RUN_REGION, RUN_REGION_YEAR, SEXES
from cohortcast.functions.arithmetic import total
from cohortcast.functions.bands import MAX_BANDED_AGE, SENIOR_AGE, WORKING_AGE
from cohortcast.functions.labels import lookup, race_and_sex_label, race_label
from cohortcast.operators.reshape import build_pivot_aggregates, stack_columns
from cohortcast.operators.scenarios import latest_run_id
from cohortcast.operators.stored_runs import (
    aggregate_cell_totals,
    compute_population_shares,
    compute_population_trend,
)
from cohortcast.sources.inputs import Inputs, Source
from cohortcast.sources.results import ResultStore
from cohortcast.sources.workspace import materialize

# Column names by race code (for the race report) and by display name (for the measure selector).
RACE_COLUMNS = {
    "B": "black_nh",
    "H": "hispanic",
    "S": "asian_nh",
    "W": "white_nh",
    "O": "other_nh",
}
MEASURE_NAMES = {
    "Population": "population",
    "Births": "births",
    "Deaths": "deaths",
    "Net Migration": "net_migration",
}
# Exclusive upper age bound for the death rate chart.
CHART_AGE_LIMIT = 100


def _is_forecast_year() -> Column:
    return F.col("yr") >= FIRST_YEAR


def report_population_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return yearly population, births, deaths and net migration for every stored run."""
    inputs = Inputs.open(spark, source)
    trend = compute_population_trend(inputs.stored_cells(), inputs.stored_flows())
    return trend.where(_is_forecast_year()).orderBy(*RUN_REGION_YEAR)


def report_latest_run_series(spark: SparkSession, source: Source) -> DataFrame:
    """Unpivot the latest run's four demographic measures into yearly series for the measure selector."""
    inputs = Inputs.open(spark, source)
    runs = inputs.raw("model_runs")
    return (
        compute_population_trend(inputs.stored_cells(), inputs.stored_flows())
        .where((F.col("run_id") == F.lit(latest_run_id(runs))) & _is_forecast_year())
        .select(
            *RUN_REGION_YEAR, stack_columns("measure_name", "amount", MEASURE_NAMES)
        )
        .join(runs, "run_id")
        .select(*RUN_REGION_YEAR, "measure_name", "dem_id", "econ_id", "amount")
    )


def report_population_by_race(spark: SparkSession, source: Source) -> DataFrame:
    """Return the yearly population of every stored run, pivoted by race."""
    cells = Inputs.open(spark, source).stored_cells().where(_is_forecast_year())
    by_race = cells.groupBy(*RUN_REGION_YEAR).agg(
        *build_pivot_aggregates(
            "race_ethn", RACE_COLUMNS, "persons", "coalesce(sum({}), 0)"
        )
    )
    return by_race.orderBy(*RUN_REGION_YEAR)


def report_race_share(spark: SparkSession, source: Source) -> DataFrame:
    """Return each race's population share by year, both unrounded and rounded to two decimal places."""
    shares = compute_population_shares(
        Inputs.open(spark, source).stored_cells(), ["race_ethn"]
    )
    return shares.withColumn("ratio_rounded", F.rint(F.col("ratio") * 100) / 100)


def report_age_pyramid(spark: SparkSession, source: Source) -> DataFrame:
    """Return population shares by age and sex, with male shares negated for the pyramid chart."""
    shares = compute_population_shares(
        Inputs.open(spark, source).stored_cells(), ["age", "sex"]
    )
    sign = F.when(F.col("sex") == "M", -1).otherwise(1)
    return shares.where(F.col("sex").isin(*SEXES)).withColumn(
        "ratio", sign * F.col("ratio")
    )


def report_age_structure(spark: SparkSession, source: Source) -> DataFrame:
    """Return broad age group totals, dependency ratio and median age by stored run, region and year."""
    age, persons = F.col("age"), F.col("persons")
    age_window = Window.partitionBy(*RUN_REGION_YEAR).orderBy("age")
    total_population = F.sum(persons).over(
        age_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    cells = Inputs.open(spark, source).stored_cells()
    children = total(F.when(age < WORKING_AGE, persons))
    seniors = total(F.when(age >= SENIOR_AGE, persons))
    working_age = F.sum(persons) - children - seniors
    return (
        aggregate_cell_totals(
            cells.where((persons > 0) & age.between(0, MAX_BANDED_AGE)),
            [*RUN_REGION_YEAR, "age"],
        )
        .withColumn(
            "past_half", 2 * F.sum(persons).over(age_window) >= total_population
        )
        .groupBy(*RUN_REGION_YEAR)
        .agg(
            children.alias("children"),
            working_age.alias("working_age"),
            seniors.alias("seniors"),
            F.try_divide(children + seniors, working_age).alias("dependency_ratio"),
            F.min(F.when(F.col("past_half"), age)).alias("median_age"),
        )
    )


def population_rollup(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Save and return persons and households with all subtotals over region, race and residence type.

    ``total_level`` is a bitmask of the rolled-up dimensions: 4 for region, 2 for race and 1 for residence type.
    """
    dimensions = ["region_id", "race_ethn", "gq_type"]
    detail_totals = aggregate_cell_totals(
        Inputs.open(spark, source).stored_cells(), ["run_id", "yr", *dimensions]
    )
    grouping_sets = [
        ["run_id", "yr", *subset]
        for size in range(4)
        for subset in combinations(dimensions, size)
    ]
    subtotals = detail_totals.groupingSets(
        grouping_sets, "run_id", "yr", *dimensions
    ).agg(
        F.grouping_id().alias("total_level"),
        F.sum("persons").alias("persons"),
        F.sum("households").alias("households"),
    )
    return (
        ResultStore.open(spark, output)
        .table("population_rollup")
        .replace(subtotals, by=["run_id"])
    )


def fastest_growing_regions(
    spark: SparkSession, source: Source, top_n: int = 10
) -> DataFrame:
    """Return each run's ``top_n`` regions by growth ratio between the run's first and last stored years."""
    region_spans = materialize(
        aggregate_cell_totals(Inputs.open(spark, source).stored_cells())
        .groupBy(*RUN_REGION)
        .agg(
            F.min("yr").alias("first_yr"),
            F.max("yr").alias("last_yr"),
            F.min_by("persons", "yr").alias("first_population"),
            F.max_by("persons", "yr").alias("last_population"),
        ),
        "region-spans",
    )
    run_spans = region_spans.groupBy("run_id").agg(
        F.min("first_yr").alias("first_yr"), F.max("last_yr").alias("last_yr")
    )
    # Spark pushes down the rank limit, so only the top N rows of each partition are shuffled.
    rank_window = Window.partitionBy("run_id").orderBy(
        F.desc("growth_ratio"), "region_id"
    )
    return (
        region_spans.join(run_spans, ["run_id", "first_yr", "last_yr"])
        .where("first_yr < last_yr AND first_population > 0")
        .withColumn("growth_ratio", F.try_divide("last_population", "first_population"))
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .select(
            "run_id",
            "place",
            "region_id",
            "first_population",
            "last_population",
            "growth_ratio",
        )
    )


def report_fertility(spark: SparkSession, source: Source) -> DataFrame:
    """Return the total fertility rate by rate version, year and race."""
    return (
        Inputs.open(spark, source)
        .cohort_rates("BIRTH")
        .groupBy("rate_version", "yr", "race_ethn")
        .agg(race_label().alias("race_label"), F.sum("rate").alias("fertility_rate"))
        .orderBy("race_label", "yr")
    )


def report_death_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return death rates below age 100 for each rate version and year, labelled by race and sex."""
    rates = (
        Inputs.open(spark, source)
        .cohort_rates("DEATH")
        .where(F.col("age") < CHART_AGE_LIMIT)
    )
    labelled = rates.withColumns(
        {"group_label": race_and_sex_label(), "death_rate": F.col("rate")}
    )
    return labelled.select(
        "rate_version", "yr", *COHORT, "group_label", "death_rate"
    ).orderBy("age", "yr")


def report_selector_domains(spark: SparkSession, source: Source) -> DataFrame:
    """List the version, year and race filter options for both rate reports, with the first year of each."""
    report = lookup("rate_type", {"BIRTH": "fertility", "DEATH": "mortality"})
    selector_exprs = {
        "version": "string(rate_version)",
        "year": "string(yr)",
        "race": "race_ethn",
    }
    return (
        Inputs.open(spark, source)
        .cohort_rates("BIRTH", "DEATH")
        .where((F.col("rate_type") == "BIRTH") | (F.col("age") < CHART_AGE_LIMIT))
        .select(
            report.alias("report"),
            stack_columns("selector", "choice", selector_exprs),
            "yr",
        )
        .groupBy("report", "selector", "choice")
        .agg(F.count("*").alias("row_count"), F.min("yr").alias("first_yr"))
    )
