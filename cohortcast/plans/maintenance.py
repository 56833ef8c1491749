"""Maintenance queries for the run log, published results and input tables.

Each query writes its tables to ``output`` (a temporary store by default) and reads its result back from them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.domain import BASE_REGION, RATE_KEY
from cohortcast.jobs import loading
from cohortcast.jobs.export import control_totals, export_runs, latest_published_runs
from cohortcast.jobs.repair import repair_rates
from cohortcast.operators.scenarios import (
    get_runnable_scenarios,
    with_economic_scenario,
)
from cohortcast.sources.inputs import Inputs, Source
from cohortcast.sources.results import ResultStore
from cohortcast.sources.run_log import RunLog


def register_runs(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Register a run for every runnable scenario without stored results, and return the full run log."""
    request = "scenarios without results"
    inputs = Inputs.open(spark, source)
    stored_run_ids = inputs.raw("run_population").select("run_id").distinct()
    scenarios_with_results = (
        inputs.raw("model_runs")
        .join(stored_run_ids, "run_id", "left_semi")
        .select("dem_id")
        .distinct()
    )
    run_log = RunLog(inputs, ResultStore.open(spark, output))
    run_log.register(
        with_economic_scenario(
            get_runnable_scenarios(inputs).join(
                scenarios_with_results, "dem_id", "left_anti"
            )
        ),
        request,
    )
    return run_log.read().select(
        "run_id",
        "dem_id",
        "econ_id",
        F.col("request").eqNullSafe(request).alias("is_new"),
    )


def run_results_export(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish all stored cells and flows, and return the control totals of the published tables.

    Each table's latest run is republished at the end, since that run may still have been writing
    rows during the export.
    """
    inputs = Inputs.open(spark, source)
    store = ResultStore.open(spark, output)
    export_runs(inputs, store)
    export_runs(inputs, store, run_ids=latest_published_runs(store))
    return control_totals(store)


def rate_revision_upsert(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert quarterly loads of corrections, duplicates and late-arriving rows, and return the current rates."""
    return loading.merge_quarterly_loads(
        Inputs.open(spark, source), ResultStore.open(spark, output)
    )


def base_population_validation(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Return the validation status and occurrence count of each distinct base population row."""
    validated_rows = loading.validate_base_population(
        Inputs.open(spark, source), ResultStore.open(spark, output)
    )
    return validated_rows.select("row_id", *BASE_REGION, "status", "copies")


def rate_validation(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Return all validation rule violations for each demographic rate row."""
    violations = loading.validate_rates(
        Inputs.open(spark, source), ResultStore.open(spark, output)
    )
    return violations.select("table_name", "row_id", "problem")


def repaired_rates(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Return original and repaired demographic rates, with missing values imputed and invalid values replaced."""
    rates = repair_rates(Inputs.open(spark, source), ResultStore.open(spark, output))
    return rates.select("table_name", *RATE_KEY, "given_rate", "rate", "status")
