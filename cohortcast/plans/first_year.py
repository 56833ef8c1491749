"""Intermediate tables for each step of a scenario's first projected year, used to validate forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.domain import (
    BASE_REGION,
    CELL,
    COHORT,
    MIGRATION_FLOWS,
    SCENARIO_REGION,
)
from cohortcast.functions import components
from cohortcast.operators import demography, legacy, projection
from cohortcast.operators.rates import (
    LEGACY_VERSION_COLUMNS,
    LONG_MIGRATION_COLUMNS,
    MIGRATION,
    VERSION_COLUMNS,
    get_first_year_cells,
    get_first_year_rates,
    only,
    with_random_draws,
    with_rates,
)
from cohortcast.operators.scenarios import (
    limit_to_first_year,
    get_legacy_scenarios,
    get_runnable_scenarios,
)
from cohortcast.sources.inputs import Inputs, Source


def _load_first_year_cells(
    inputs: Inputs, *rate_types: str, among: DataFrame | None = None
) -> DataFrame:
    return get_first_year_cells(
        inputs,
        get_runnable_scenarios(inputs),
        only(VERSION_COLUMNS, *rate_types),
        among,
    )


def _compute_survivors(inputs: Inputs) -> DataFrame:
    return demography.apply_mortality(
        demography.apply_migration(_load_first_year_cells(inputs, MIGRATION, "DEATH"))
    )


def _compute_births(inputs: Inputs) -> DataFrame:
    cells = with_random_draws(
        _load_first_year_cells(inputs, MIGRATION, "BIRTH").withColumnRenamed(
            "start_yr", "yr"
        ),
        inputs,
    )
    return demography.compute_births(demography.apply_migration(cells))


def _compute_infant_survival(inputs: Inputs) -> DataFrame:
    death_rates = get_first_year_rates(
        inputs, get_runnable_scenarios(inputs), only(VERSION_COLUMNS, "DEATH")
    )
    newborns = demography.aggregate_newborns(_compute_births(inputs))
    return demography.apply_infant_mortality(
        with_rates(newborns, death_rates.where(F.col("age") == 0))
    )


def migration_flows(spark: SparkSession, source: Source) -> DataFrame:
    """Return domestic and foreign in- and out-migration and the non-migrating population by cell."""
    migrated = demography.apply_migration(
        _load_first_year_cells(Inputs.open(spark, source), MIGRATION)
    )
    return migrated.select(*SCENARIO_REGION, *CELL, *MIGRATION_FLOWS, "non_mig_pop")


def non_migrating_ungated(spark: SparkSession, source: Source) -> DataFrame:
    """Apply out-migration to all cell types, returning nulls where rates are missing."""
    migrated = demography.apply_out_migration_to_all_cells(
        _load_first_year_cells(Inputs.open(spark, source), MIGRATION)
    )
    return migrated.select(
        *SCENARIO_REGION, *CELL, "dout", "fout", "mig_dout", "mig_fout", "non_mig_pop"
    )


def deaths_by_type(spark: SparkSession, source: Source) -> DataFrame:
    """Return deaths per cohort, pivoted by residence type and military family status."""
    return demography.pivot_deaths(
        _compute_survivors(Inputs.open(spark, source)), SCENARIO_REGION
    )


def births_by_mother_cohort(spark: SparkSession, source: Source) -> DataFrame:
    """Return births by mother's age and race, split by sex using the stored random draws."""
    births = _compute_births(Inputs.open(spark, source))
    return births.select(
        *SCENARIO_REGION,
        "age",
        "race_ethn",
        "non_mig_pop",
        "births",
        "births_m",
        "births_f"
    )


def newborn_survival(spark: SparkSession, source: Source) -> DataFrame:
    """Return newborn counts, deaths and survivors by race and sex."""
    infants = _compute_infant_survival(Inputs.open(spark, source))
    return infants.select(
        *SCENARIO_REGION,
        "race_ethn",
        "sex",
        "new_born",
        "new_deaths",
        "new_born_survived"
    )


def total_deaths(spark: SparkSession, source: Source) -> DataFrame:
    """Return reported deaths per cohort, covering non-migrants in mobile cells plus newborns at age 0."""
    inputs = Inputs.open(spark, source)
    return demography.aggregate_deaths_with_infants(
        _compute_survivors(inputs), _compute_infant_survival(inputs)
    )


def aged_survivors(spark: SparkSession, source: Source) -> DataFrame:
    """Return surviving non-migrants aged by one year, before adding in-migrants and newborns."""
    return demography.age_population(_compute_survivors(Inputs.open(spark, source)))


def new_population(spark: SparkSession, source: Source) -> DataFrame:
    """Return the population added to each cohort: in-migrants plus surviving newborns at age 0."""
    inputs = Inputs.open(spark, source)
    return demography.newcomers(
        demography.apply_migration(_load_first_year_cells(inputs, MIGRATION)),
        _compute_infant_survival(inputs),
    )


def first_year_population(spark: SparkSession, source: Source) -> DataFrame:
    """Project every cell by one full year, recomputing group quarters and household counts."""
    inputs = Inputs.open(spark, source)
    projected = projection.project(
        inputs, limit_to_first_year(get_runnable_scenarios(inputs))
    )
    return projection.existing_cells(projected).select(
        *SCENARIO_REGION, *CELL, "persons", "households"
    )


def lost_arrivals_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return the in-migrants that the projection drops because no cell matches their age after ageing."""
    inputs = Inputs.open(spark, source)
    vacated_cells = _load_first_year_cells(
        inputs,
        MIGRATION,
        among=demography.find_vacated_cells(inputs.base_cells(), BASE_REGION),
    )
    dropped_arrivals = vacated_cells.withColumn(
        "arrivals", components.arrivals("persons", "din", "fin").cast("long")
    )
    return dropped_arrivals.where("arrivals != 0").select(
        *SCENARIO_REGION, *COHORT, "arrivals"
    )


def _load_legacy_cells(inputs: Inputs, *rate_types: str) -> DataFrame:
    return get_first_year_cells(
        inputs, get_legacy_scenarios(inputs), only(LEGACY_VERSION_COLUMNS, *rate_types)
    )


def legacy_net_migration(spark: SparkSession, source: Source) -> DataFrame:
    """Return the legacy model's in- and out-migration for each mobile cell."""
    migrated = legacy.migrate(
        _load_legacy_cells(Inputs.open(spark, source), *LONG_MIGRATION_COLUMNS)
    )
    flow_columns = [
        "mig_din",
        "mig_dout",
        "mig_fin",
        "mig_fout",
        "mig_out_net",
        "mig_in_net",
    ]
    return legacy.filter_migrating_cells(migrated).select(
        *SCENARIO_REGION, *COHORT, *flow_columns
    )


def legacy_non_migrating(spark: SparkSession, source: Source) -> DataFrame:
    """Return the legacy model's out-migrants and non-migrants for cells where ``non_mig_pop`` is nonzero or null."""
    migrated = legacy.migrate(
        _load_legacy_cells(Inputs.open(spark, source), *LONG_MIGRATION_COLUMNS)
    )
    non_migrants = migrated.where(legacy.is_nonzero_or_null("non_mig_pop"))
    return non_migrants.select(
        *SCENARIO_REGION, *CELL, "persons", "mig_out_net", "non_mig_pop"
    )


def legacy_deaths(spark: SparkSession, source: Source) -> DataFrame:
    """Return the legacy model's non-migrants, deaths and survivors.

    Deaths in special populations are reported but not subtracted.
    """
    cells = _load_legacy_cells(
        Inputs.open(spark, source), *LONG_MIGRATION_COLUMNS, "DEATH"
    )
    survivors = legacy.survive(legacy.migrate(cells)).where(
        legacy.is_nonzero_or_null("non_mig_pop")
    )
    return survivors.select(
        *SCENARIO_REGION, *CELL, "non_mig_pop", "deaths", "survived"
    )


def legacy_group_quarters(spark: SparkSession, source: Source) -> DataFrame:
    """Return the base cells with INS and OTH recomputed from household cells using the supplied ratios."""
    return legacy.rebuild_group_quarters(
        _load_legacy_cells(
            Inputs.open(spark, source), *legacy.GROUP_QUARTERS_RATIO_COLUMNS
        )
    )


def legacy_first_year_population(spark: SparkSession, source: Source) -> DataFrame:
    """Project every cell by one year with the legacy model: ageing, in-migration, births and group quarters."""
    inputs = Inputs.open(spark, source)
    cells = legacy.project(inputs, limit_to_first_year(get_legacy_scenarios(inputs)))
    return cells.where(F.col("gq_type").isNotNull()).select(
        *SCENARIO_REGION, *CELL, "persons"
    )
