"""Income and employment queries over stored runs.

Queries that run a job write its tables to ``output`` (a temporary store by default) and read
their results back from the saved tables.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortcast.domain import RUN_REGION_YEAR, WORK_GROUP
from cohortcast.jobs.economic import (
    EMPLOYMENT_TABLES,
    INCOME_TABLES,
    run_economic,
    run_latest,
)
from cohortcast.operators import employment, income
from cohortcast.operators.assumptions import Assumptions
from cohortcast.operators.civilians import (
    population_by_band,
    aggregate_population_by_year,
    read_civilian_cells,
)
from cohortcast.operators.reshape import unpivot_measures
from cohortcast.operators.scenarios import get_linked_runs
from cohortcast.operators.skew import fan_out
from cohortcast.sources.inputs import Inputs, Source
from cohortcast.sources.results import ResultStore
from cohortcast.sources.workspace import materialize

# Maximum absolute difference allowed between the calibrated and target unemployment rates.
TARGET_TOLERANCE = 0.001


def _load_bands_and_assumptions(
    spark: SparkSession, source: Source
) -> tuple[DataFrame, Assumptions]:
    inputs = Inputs.open(spark, source)
    return population_by_band(read_civilian_cells(inputs)), Assumptions(inputs)


def non_wage_income_forecast(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Run the income job and return seven types of non-wage income by run, region and year."""
    store = ResultStore.open(spark, output)
    run_economic(Inputs.open(spark, source), store, tables=INCOME_TABLES)
    return store.read("non_wage_income")


def employment_forecast(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Run the employment job and return labor force, jobs, wages, personal income and taxable retail sales."""
    store = ResultStore.open(spark, output)
    run_economic(Inputs.open(spark, source), store, tables=EMPLOYMENT_TABLES)
    return store.read("emp_summary")


def latest_run_economy(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Run both economic jobs on the latest run and return each saved measure as a yearly series.

    The results are written twice to simulate a retry, so the output also shows that writes are
    idempotent: they overwrite the run's rows instead of appending.
    """
    inputs = Inputs.open(spark, source)
    store = ResultStore.open(spark, output)
    results = run_latest(inputs, store)
    store.replace(results, by=["run_id"])
    summary = store.table("emp_summary").read_matching(
        results["emp_summary"].select("run_id")
    )
    return unpivot_measures(summary, RUN_REGION_YEAR)


def civilian_population_by_band(spark: SparkSession, source: Source) -> DataFrame:
    """Return the civilian household population and skipped cell count by work band, sex and race."""
    groups = population_by_band(read_civilian_cells(Inputs.open(spark, source)))
    return groups.where("has_households").select(
        *RUN_REGION_YEAR, *WORK_GROUP, "persons", "skipped_cells"
    )


def adult_civilians_by_income_band(spark: SparkSession, source: Source) -> DataFrame:
    """Return the civilian population in each of the eight income bands used to compute non-wage income."""
    yearly_totals = aggregate_population_by_year(
        read_civilian_cells(Inputs.open(spark, source))
    )
    return yearly_totals.where("has_households").select(
        *RUN_REGION_YEAR, F.explode("adults").alias("age_cat", "persons")
    )


def income_by_type_and_age(spark: SparkSession, source: Source) -> DataFrame:
    """Return non-wage income by income type and age band, applying real growth after 2014."""
    inputs = Inputs.open(spark, source)
    amounts = income.income_by_band(read_civilian_cells(inputs), Assumptions(inputs))
    multiplier = F.col("income_multiplier").alias("multiplier")
    return amounts.select(
        *RUN_REGION_YEAR, "age_cat", "income_type", "persons", multiplier, "amount"
    )


def military_income(spark: SparkSession, source: Source) -> DataFrame:
    """Return military personnel in group quarters and households, and their pay with real growth after 2014."""
    inputs = Inputs.open(spark, source)
    assumptions = Assumptions(inputs)
    yearly_totals = aggregate_population_by_year(
        read_civilian_cells(inputs).where("has_military")
    )
    military_pay = income.with_military_income(
        assumptions.with_multipliers(assumptions.with_year(yearly_totals))
    )
    multiplier = F.col("military_multiplier").alias("multiplier")
    return military_pay.select(
        *RUN_REGION_YEAR, "mil_gc_pop", "mil_hh_pop", multiplier, "military_income"
    )


def work_force_calibrated(spark: SparkSession, source: Source) -> DataFrame:
    """Return labor force and unemployment by work band, sex and race, calibrated to each year's target rate."""
    measures = [
        "persons",
        "labor_force",
        "first_pass",
        "adjustment",
        "unemployed",
        "work_force",
    ]
    groups = employment.work_force_by_group(*_load_bands_and_assumptions(spark, source))
    return groups.where("can_work").select(*RUN_REGION_YEAR, *WORK_GROUP, *measures)


def unemployment_target_check(spark: SparkSession, source: Source) -> DataFrame:
    """Compare unemployment before and after calibration with its target, and report groups missing a rate."""
    final_rate = F.try_divide("unemployed", "labor_force")
    return (
        employment.work_force_by_year(*_load_bands_and_assumptions(spark, source))
        .where("can_work")
        .select(
            *RUN_REGION_YEAR,
            F.try_divide("first_pass", "labor_force").alias("first_rate"),
            final_rate.alias("final_rate"),
            F.col("ur1").alias("target_rate"),
            "open_groups",
            (F.abs(final_rate - F.col("ur1")) <= TARGET_TOLERANCE)
            .eqNullSafe(True)
            .alias("on_target"),
        )
    )


def commuting_and_jobs(spark: SparkSession, source: Source) -> DataFrame:
    """Return local and commuting worker counts, along with local, external and total jobs."""
    worker_columns = ["work_force", "work_force_outside", "work_force_local"]
    yearly_jobs = employment.with_jobs(
        employment.work_force_by_year(*_load_bands_and_assumptions(spark, source))
    )
    return yearly_jobs.where("can_work").select(
        *RUN_REGION_YEAR, *worker_columns, "jobs_local", "jobs_total", "jobs_external"
    )


def sector_jobs_pay(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Save and return each run's jobs and pay by sector, including years with sector shares but no jobs."""
    groups, assumptions = _load_bands_and_assumptions(spark, source)
    yearly_jobs = employment.with_jobs(
        employment.work_force_by_year(groups, assumptions, income=False)
    )
    sectors_table = ResultStore.open(spark, output).table("sectors")
    return sectors_table.replace(
        employment.jobs_by_sector(yearly_jobs, assumptions), by=["run_id"]
    )


def economic_scenario_sweep(spark: SparkSession, source: Source) -> DataFrame:
    """Evaluate each stored population under every economic scenario run with its demographic scenario.

    ``income_ratio`` is personal income relative to that under the run's original scenario. Cells
    are aggregated to bands once, before being replicated across scenarios.
    """
    inputs = Inputs.open(spark, source)
    runs = get_linked_runs(inputs)
    run_scenario_pairs = fan_out(
        runs.select("run_id", "dem_id"),
        runs.select("dem_id", "econ_id").distinct(),
        ["dem_id"],
    )
    alternatives = materialize(
        run_scenario_pairs.select("run_id", "econ_id"), "alternatives"
    )
    groups = fan_out(
        population_by_band(read_civilian_cells(inputs)).drop("econ_id"),
        alternatives,
        ["run_id"],
    )
    baseline_income = F.max(
        F.when(F.col("econ_id") == F.col("own_econ_id"), F.col("personal_income"))
    )
    ratio = F.try_divide(
        "personal_income", baseline_income.over(Window.partitionBy(*RUN_REGION_YEAR))
    )
    measures = ["labor_force", "jobs_total", "personal_income", "taxable_retail_sales"]
    return (
        employment.economy_by_year(groups, Assumptions(inputs))
        .where("can_work")
        .join(
            inputs.raw("model_runs").select(
                "run_id", F.col("econ_id").alias("own_econ_id")
            ),
            "run_id",
        )
        .select(
            "run_id",
            "econ_id",
            "region_id",
            "yr",
            *measures,
            ratio.alias("income_ratio"),
        )
    )


def labor_force_change_split(spark: SparkSession, source: Source) -> DataFrame:
    """Decompose the year-over-year labor force change into population and participation effects."""
    return employment.split_labor_force_change(
        *_load_bands_and_assumptions(spark, source)
    )
