"""Extracts of scenario inputs resolved by version id, and listings of scenarios and runs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.domain import BASE_REGION, CELL, COHORT, PLACEHOLDER_ID, SCENARIO_REGION
from cohortcast.operators.assumptions import Assumptions
from cohortcast.operators.demography import with_group_quarters_ratio
from cohortcast.operators.rates import (
    LEGACY_VERSION_COLUMNS,
    VERSION_COLUMNS,
    pivot_migration,
    get_scenario_rates,
    with_random_draws,
)
from cohortcast.operators.scenarios import (
    get_legacy_scenarios,
    get_runnable_scenarios,
    get_scenario_cells,
)
from cohortcast.operators.skew import fan_out
from cohortcast.sources.inputs import Inputs, Source


def base_population_extract(spark: SparkSession, source: Source) -> DataFrame:
    """Return the base cells of every demographic scenario, runnable or not, filling null households with 0."""
    inputs = Inputs.open(spark, source)
    cells = get_scenario_cells(inputs, inputs.raw("dem_scenarios"))
    return cells.select(*SCENARIO_REGION, *CELL, "persons", "households").fillna(
        {"households": 0}
    )


def group_quarters_ratio(spark: SparkSession, source: Source) -> DataFrame:
    """Return the household population of each base cell's cohort and, for INS and OTH cells, their ratio to it."""
    cells = with_group_quarters_ratio(
        Inputs.open(spark, source).base_cells(), BASE_REGION
    )
    return cells.select(*BASE_REGION, *CELL, "hhp_persons", "ratio")


def scenario_rate_extract(spark: SparkSession, source: Source) -> DataFrame:
    """Return all rates for each runnable scenario by year and cohort, with nulls for missing rates."""
    inputs = Inputs.open(spark, source)
    return _extract_rates(inputs, get_runnable_scenarios(inputs), VERSION_COLUMNS)


def legacy_rate_extract(spark: SparkSession, source: Source) -> DataFrame:
    """Return the legacy model's rates and group quarters ratios by scenario, year and cohort."""
    inputs = Inputs.open(spark, source)
    return _extract_rates(inputs, get_legacy_scenarios(inputs), LEGACY_VERSION_COLUMNS)


def _extract_rates(
    inputs: Inputs, scenarios: DataFrame, version_columns: Mapping[str, str]
) -> DataFrame:
    rates = with_random_draws(
        get_scenario_rates(inputs, scenarios, version_columns), inputs
    )
    key_columns = ["dem_id", "yr", *COHORT]
    return rates.select(*key_columns, *rates.drop(*key_columns, "fertile").columns)


def pivot_migration_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot long-format migration rates into four columns, averaging duplicate and superseded rows."""
    return pivot_migration(Inputs.open(spark, source).raw("cohort_rates"))


def econ_rate_extract(spark: SparkSession, source: Source) -> DataFrame:
    """Return each economic scenario's yearly assumptions and income growth multipliers."""
    assumptions = Assumptions(Inputs.open(spark, source))
    return assumptions.with_multipliers(assumptions.by_year())


def labor_rate_extract(spark: SparkSession, source: Source) -> DataFrame:
    """Return participation and unemployment rates by economic scenario, year, work band, sex and race."""
    return Assumptions(Inputs.open(spark, source)).by_work_group()


def sector_rate_extract(spark: SparkSession, source: Source) -> DataFrame:
    """Return job share and annual pay by economic scenario, year and sector; either may be null."""
    return Assumptions(Inputs.open(spark, source)).by_sector().drop("listed")


def income_share_extract(spark: SparkSession, source: Source) -> DataFrame:
    """Return mean income and recipient share by economic scenario, year, age band and income type."""
    inputs = Inputs.open(spark, source)
    scenario_versions = inputs.raw("econ_scenarios").select(
        "econ_id", F.col("inc1_id").alias("income_id")
    )
    shares = fan_out(inputs.income_shares(), scenario_versions, ["income_id"])
    return shares.select(
        "econ_id", "yr", "age_cat", "income_type", "income", "income_share"
    )


def scenario_catalog(spark: SparkSession, source: Source) -> DataFrame:
    """List the selectable scenarios with their label, run count and latest run id."""
    inputs = Inputs.open(spark, source)

    def list_scenarios(
        kind: str, table_name: str, id_column: str, label_expr: str
    ) -> DataFrame:
        runs_by_scenario = inputs.raw("model_runs").groupBy(id_column)
        run_stats = runs_by_scenario.agg(
            F.count("*").alias("run_count"), F.max("run_id").alias("latest_run_id")
        )
        return (
            inputs.raw(table_name)
            .where(F.col(id_column) != PLACEHOLDER_ID)
            .join(run_stats, id_column, "left")
            .withColumns(
                {
                    "kind": F.lit(kind),
                    "scenario_id": F.col(id_column),
                    "label": F.expr(label_expr),
                }
            )
            .select("kind", "scenario_id", "label", "run_count", "latest_run_id")
        )

    return (
        list_scenarios(
            "demographic",
            "dem_scenarios",
            "dem_id",
            "'ID: ' || dem_id || ', Description: ' || desc_short",
        )
        .union(
            list_scenarios("economic", "econ_scenarios", "econ_id", "string(econ_id)")
        )
        .fillna({"run_count": 0})
        .orderBy("kind", "scenario_id")
    )


def latest_run(spark: SparkSession, source: Source) -> DataFrame:
    """Return the run with the highest id, as used by the latest-run reports."""
    return (
        Inputs.open(spark, source).raw("model_runs").orderBy(F.desc("run_id")).limit(1)
    )
