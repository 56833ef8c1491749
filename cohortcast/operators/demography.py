"""The steps of one year of the cohort-component model, applied to cells already joined to their rates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.domain import (
    CELL,
    COHORT,
    MIGRATION_RATES,
    RESIDENCE_TYPES,
    SCENARIO_REGION,
    TOP_AGE,
)
from cohortcast.functions import components
from cohortcast.functions.arithmetic import headcount, or_zero, total
from cohortcast.functions.components import is_household, is_derived_gq, is_mobile
from cohortcast.operators.reshape import build_pivot_aggregates, stack_columns

DEATH_COLUMNS = {
    f"{gq_type}_{mildep}": f"{gq_type}_{mildep}".lower()
    for gq_type in RESIDENCE_TYPES
    for mildep in "NY"
}
DEATH_COLUMNS["HHP_N"] = "deaths_hhp_non_mil"


def with_group_quarters_ratio(cells: DataFrame, group_key: Sequence[str]) -> DataFrame:
    """Add the cohort's ``hhp_persons`` and, for INS and OTH cells, their ``ratio`` to it."""
    cohort_window = Window.partitionBy(*group_key, *COHORT)
    household_persons = F.sum(F.when(is_household(), F.col("persons"))).over(
        cohort_window
    )
    ratio = F.when(is_derived_gq(), F.try_divide("persons", "hhp_persons"))
    return cells.withColumn("hhp_persons", or_zero(household_persons)).withColumn(
        "ratio", or_zero(ratio)
    )


def apply_migration(cells: DataFrame) -> DataFrame:
    """Add the four migration flows and ``non_mig_pop``, the non-migrant population."""
    at_risk = or_zero(F.when(is_mobile(), F.col("persons")))
    flows = {
        f"mig_{rate}": components.migrant_count(at_risk, rate).cast("long")
        for rate in MIGRATION_RATES
    }
    return cells.withColumns(flows).withColumn(
        "non_mig_pop", F.expr("coalesce(persons, 0) - mig_dout - mig_fout")
    )


def apply_out_migration_to_all_cells(cells: DataFrame) -> DataFrame:
    """Apply out-migration to all cell types. Missing rates propagate as nulls."""
    migrated = cells.withColumns(
        {f"mig_{rate}": headcount("persons", rate) for rate in ("dout", "fout")}
    )
    return migrated.withColumn(
        "non_mig_pop", F.col("persons") - F.col("mig_dout") - F.col("mig_fout")
    )


def apply_mortality(non_migrants: DataFrame) -> DataFrame:
    """Add ``deaths`` and ``survivors``. Deaths are reported for all cells but subtracted only from mobile ones."""
    with_deaths = non_migrants.withColumn(
        "deaths", components.deaths("non_mig_pop", "death_rate").cast("long")
    )
    mobile_deaths = F.when(is_mobile(), F.col("deaths")).otherwise(0)
    return with_deaths.withColumn("survivors", F.col("non_mig_pop") - mobile_deaths)


def pivot_deaths(deaths: DataFrame, group_key: Sequence[str]) -> DataFrame:
    """Pivot deaths to one row per cohort, with a column per residence type and military family status."""
    return deaths.groupBy(*group_key, *COHORT).agg(
        *build_pivot_aggregates("gq_type || '_' || mildep", DEATH_COLUMNS, "deaths")
    )


def compute_births(non_migrants: DataFrame) -> DataFrame:
    """Return the mobile, fertile female cells, with their ``births`` split into ``births_m`` and ``births_f``."""
    return (
        non_migrants.where(is_mobile() & (F.col("sex") == "F") & F.col("fertile"))
        .withColumn("births", headcount("non_mig_pop", or_zero("birth_rate")))
        .withColumn(
            "births_m", components.boys("births", or_zero("random_number")).cast("long")
        )
        .withColumn("births_f", F.col("births") - F.col("births_m"))
    )


def aggregate_newborns(births: DataFrame) -> DataFrame:
    """Sum births across maternal ages into age-0 cohorts by race and sex."""
    group_key = [*SCENARIO_REGION, "race_ethn"]
    return (
        births.groupBy(*group_key)
        .agg(F.sum("births_m").alias("boys"), F.sum("births_f").alias("girls"))
        .select(
            *group_key,
            F.lit(0).alias("age"),
            stack_columns("sex", "new_born", {"M": "boys", "F": "girls"}),
        )
    )


def apply_infant_mortality(newborns: DataFrame) -> DataFrame:
    """Add ``new_deaths`` and ``new_born_survived``; both are null if the death rate is missing."""
    with_deaths = newborns.withColumn("new_deaths", headcount("new_born", "death_rate"))
    return with_deaths.withColumn(
        "new_born_survived", F.col("new_born") - F.col("new_deaths")
    )


def age_population(survivors: DataFrame) -> DataFrame:
    """Age mobile survivors by one year, keep an empty age-0 cell for newborns, and cap ages at ``TOP_AGE``."""
    age = F.col("age")
    next_age = F.least(age.cast("long") + is_mobile().cast("int"), F.lit(TOP_AGE)).cast(
        "int"
    )
    aged_cell = F.struct(next_age.alias("age"), "survivors")
    empty_cell = F.struct(age, F.lit(0).cast("long").alias("survivors"))
    next_cells = F.when(
        is_mobile() & (age == 0), F.array(aged_cell, empty_cell)
    ).otherwise(F.array(aged_cell))
    return (
        survivors.select(
            *SCENARIO_REGION,
            "race_ethn",
            "sex",
            "gq_type",
            "mildep",
            F.inline(next_cells),
        )
        .groupBy(*SCENARIO_REGION, *CELL)
        .agg(F.sum("survivors").alias("survivors"))
    )


def aggregate_deaths_with_infants(
    survivors: DataFrame, infants: DataFrame
) -> DataFrame:
    """Sum each cohort's ``deaths`` among mobile non-migrants and, at age 0, newborns."""
    key = [*SCENARIO_REGION, *COHORT]
    return (
        survivors.groupBy(*key)
        .agg(total(F.when(is_mobile(), F.col("deaths"))).alias("stayer_deaths"))
        .join(infants.select(*key, "new_deaths"), key, "left")
        .fillna({"new_deaths": 0})
        .withColumn("deaths", F.col("stayer_deaths") + F.col("new_deaths"))
    )


def newcomers(migrated: DataFrame, infants: DataFrame) -> DataFrame:
    """Compute each mobile cell's ``new_pop``: in-migrants, who do not age this year, plus surviving newborns.

    As in the projection, newborns are dropped if there is no age-0 cell for their race and sex.
    """
    key = [*SCENARIO_REGION, *COHORT]
    in_migrants = migrated.where(is_mobile()).select(
        *key, (F.col("mig_din") + F.col("mig_fin")).alias("arrivals")
    )
    return (
        in_migrants.join(infants.select(*key, "new_born_survived"), key, "left")
        .fillna({"new_born_survived": 0})
        .withColumn("new_pop", F.col("arrivals") + F.col("new_born_survived"))
    )


def find_vacated_cells(cells: DataFrame, group_key: Sequence[str]) -> DataFrame:
    """Return the mobile cells that no cohort ages into, and that therefore cannot receive in-migrants."""
    age = F.col("age")
    previous_age = F.lag("age").over(
        Window.partitionBy(*group_key, "race_ethn", "sex").orderBy("age")
    )
    is_repopulated = age.isin(0, TOP_AGE) | (
        (age < TOP_AGE) & (F.col("younger") + 1).eqNullSafe(age)
    )
    return (
        cells.where(is_mobile())
        .withColumn("younger", previous_age)
        .where(~is_repopulated)
        .drop("younger")
    )
