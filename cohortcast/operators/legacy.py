"""The legacy projection model.

Unlike in the current model, in-migrants age with the survivors, there is no infant mortality,
nobody survives past age 100, INS and OTH cells are rebuilt from supplied ratios, and a missing rate
yields a null count instead of falling back to a default. A count that overflows is also null, as
are the totals for its region and year.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.domain import (
    BASE_REGION,
    CELL,
    COHORT,
    MIGRATION_RATES,
    SCENARIO_REGION,
    TOP_AGE,
)
from cohortcast.functions.arithmetic import (
    column,
    to_count_or_null,
    has_overflowed,
    or_zero,
    sum_projected,
    rounded_product,
)
from cohortcast.functions.arrays import array_sum, let
from cohortcast.functions.components import is_household, is_derived_gq, is_mobile
from cohortcast.operators import ladder
from cohortcast.operators.rates import LEGACY_VERSION_COLUMNS
from cohortcast.operators.reshape import stack_columns
from cohortcast.sources.inputs import Inputs

GROUP_QUARTERS_RATIO_COLUMNS = {"INS": "ins_ratio", "OTH": "oth_ratio"}


def migrate(cells: DataFrame) -> DataFrame:
    """Add the four migration flows, their sums ``mig_out_net`` and ``mig_in_net``, and ``non_mig_pop``."""
    mobile = is_mobile()
    flows = {
        f"mig_{rate}": F.when(mobile, _apply_rate("persons", rate)).otherwise(0)
        for rate in MIGRATION_RATES
    }
    return (
        cells.withColumns(flows)
        .withColumns(
            {
                "mig_out_net": F.expr("mig_dout + mig_fout"),
                "mig_in_net": F.expr("mig_din + mig_fin"),
            }
        )
        .withColumn("non_mig_pop", F.col("persons") - F.col("mig_out_net"))
    )


def survive(non_migrants: DataFrame) -> DataFrame:
    """Add ``deaths`` and ``survived``. Deaths are reported for all cells but subtracted only from mobile ones."""
    with_deaths = non_migrants.withColumn(
        "deaths", _apply_rate("non_mig_pop", "death_rate")
    )
    mobile_deaths = F.when(is_mobile(), F.col("deaths")).otherwise(0)
    return with_deaths.withColumn("survived", F.col("non_mig_pop") - mobile_deaths)


def filter_migrating_cells(cells: DataFrame) -> DataFrame:
    """Return the mobile cells, excluding those whose four migration rates are all 0. Null does not count as 0."""
    all_rates_zero = F.expr(" AND ".join(f"{rate} <=> 0" for rate in MIGRATION_RATES))
    return cells.where(is_mobile() & ~all_rates_zero)


def is_nonzero_or_null(count_column: str) -> Column:
    """Return the filter condition for result tables, which omit zero counts but keep nulls."""
    return ~F.col(count_column).eqNullSafe(0)


def rebuild_group_quarters(cells: DataFrame) -> DataFrame:
    """Recompute the INS and OTH cells by applying the supplied ratios to each cohort's household cells."""
    gq_counts = {
        gq_type: or_zero(_apply_rate("persons", ratio))
        for gq_type, ratio in GROUP_QUARTERS_RATIO_COLUMNS.items()
    }
    is_original = F.col("kind") == "own"
    return (
        cells.where(~is_derived_gq())
        .withColumns(gq_counts)
        .select(
            *SCENARIO_REGION,
            *CELL,
            stack_columns(
                "kind", "size", {"own": "persons"} | {name: name for name in gq_counts}
            ),
        )
        .where(is_original | is_household())
        .groupBy(
            *SCENARIO_REGION,
            *COHORT,
            F.when(is_original, F.col("gq_type"))
            .otherwise(F.col("kind"))
            .alias("gq_type"),
            F.when(is_original, F.col("mildep")).otherwise("N").alias("mildep"),
        )
        .agg(F.sum("size").alias("persons"))
    )


def project(inputs: Inputs, scenarios: DataFrame) -> DataFrame:
    """Project runnable scenarios and return their cells at the end of each ``yr``.

    A cohort without cells has one row with a null gq_type, so that no region drops out of a summary.
    """
    cohorts = _aggregate_cohorts(inputs.base_cells())
    base_population = inputs.raw("base_population")
    cohort_arrays = ladder.build(
        inputs,
        scenarios,
        LEGACY_VERSION_COLUMNS,
        cohorts,
        "base_population_id",
        base_population,
    )
    initial_state = F.transform(
        "rungs.cells",
        lambda cells: _build_cell_state(
            cells["has_mobile"], cells["mobile"].cast("double")
        ),
    )
    return _explode_cells(
        ladder.climb(cohort_arrays, initial_state, _project_next_year)
    )


def summarize_population(cells: DataFrame, key: Sequence[str]) -> DataFrame:
    """Sum the population by ``key``, with subtotals for the HHP, INS and OTH residence types."""
    aliases = {"HHP": "hhp_persons", "INS": "ins_persons", "OTH": "oth_persons"}
    subtotals = [
        sum_projected(f"if(gq_type = '{gq_type}', persons, NULL)").alias(name)
        for gq_type, name in aliases.items()
    ]
    return cells.groupBy(*key).agg(
        sum_projected("persons").alias("population"), *subtotals
    )


def _apply_rate(persons: str, rate: str) -> Column:
    return to_count_or_null(f"rint({persons} * {rate})")


def _aggregate_cohorts(cells: DataFrame) -> DataFrame:
    """Aggregate each cohort into its ``mobile`` population and the ``settled`` cells that carry over each year."""
    mobile = is_mobile()
    is_carried_over = ~mobile & ~is_derived_gq() & (F.col("age") < TOP_AGE)
    cohort_struct = F.struct(
        F.bool_or(mobile).alias("has_mobile"),
        F.sum(F.when(mobile, F.col("persons"))).alias("mobile"),
        F.collect_list(
            F.when(is_carried_over, F.struct("gq_type", "mildep", "persons"))
        ).alias("settled"),
    )
    cohorts = cells.repartition(*BASE_REGION, "race_ethn").groupBy(
        *BASE_REGION, *COHORT
    )
    return cohorts.agg(cohort_struct.alias("cells"))


def _build_cell_state(exists: Column, persons: Column) -> Column:
    """Build a cohort's state. A null struct means no mobile cell; null ``persons`` means a cell of unknown size."""
    return F.when(exists, F.struct(persons.alias("persons")))


def _project_next_year(cells: Column, rates: Column) -> Column:
    """Advance an array of mobile cell states by one year."""

    def count_non_migrants(persons: Column, rate: Column) -> Column:
        return (
            persons
            - rounded_product(persons, rate["dout"])
            - rounded_product(persons, rate["fout"])
        )

    def apply_migration_and_mortality(cell: Column, rate: Column) -> Column:
        persons = cell["persons"]
        non_migrants = count_non_migrants(cell["persons"], rate)
        in_migrants = rounded_product(persons, rate["din"]) + rounded_product(
            persons, rate["fin"]
        )
        return _build_cell_state(
            cell.isNotNull(),
            non_migrants
            - rounded_product(non_migrants, rate["death_rate"])
            + in_migrants,
        )

    def count_births(cell: Column, rate: Column) -> Column:
        births = rounded_product(
            count_non_migrants(cell["persons"], rate), rate["birth_rate"]
        )
        return F.when(
            rate["birth_rate"].isNotNull(),
            ladder.children(births, rate["random_number"]),
        )

    def age_cohorts(total_births: Column) -> Column:
        has_women = F.exists(
            F.zip_with(
                cells, "rungs.sex", lambda cell, sex: cell.isNotNull() & (sex == "F")
            ),
            column,
        )

        def compute_next_state(cohort: Column, index: Column) -> Column:
            prev_index = index - 1
            can_age = F.get("rungs", prev_index)["age"] < TOP_AGE - 1
            aged_cell = F.when(
                can_age,
                apply_migration_and_mortality(
                    F.get(cells, prev_index), F.get(rates, prev_index)
                ),
            )
            newborns = F.when(
                (cohort["age"] == 0) & has_women,
                ladder.newborns_of(cohort["sex"], total_births),
            )
            return F.coalesce(
                _build_cell_state(
                    newborns.isNotNull(), newborns + or_zero(aged_cell["persons"])
                ),
                aged_cell,
            )

        return ladder.state(F.transform("rungs", compute_next_state))

    return let(ladder.all_born(F.zip_with(cells, rates, count_births)), age_cohorts)


def _explode_cells(cohort_years: DataFrame) -> DataFrame:
    """Explode each cohort-year into its mobile and carried-over cells, plus the derived INS and OTH cells."""

    def build_cell(gq_type: str, persons: Column) -> Column:
        return F.struct(
            F.lit(gq_type).alias("gq_type"),
            F.lit("N").alias("mildep"),
            persons.alias("persons"),
        )

    def build_gq_cell(gq_type: str, ratio: str) -> Column:
        return build_cell(
            gq_type,
            array_sum(
                "homes",
                lambda cell: rounded_product(cell["persons"], f"rates.{ratio}"),
                "double",
            ),
        )

    mobile = F.when(
        F.col("after").isNotNull(), F.array(build_cell("HHP", F.col("after.persons")))
    )
    derived = F.when(
        F.array_size("homes") > 0,
        F.array(
            *[build_gq_cell(*pair) for pair in GROUP_QUARTERS_RATIO_COLUMNS.items()]
        ),
    )
    empty = F.array()
    return (
        cohort_years.withColumn(
            "kept",
            F.concat(F.coalesce(mobile, empty), F.coalesce("cells.settled", empty)),
        )
        .withColumn("homes", F.filter("kept", lambda cell: cell["gq_type"] == "HHP"))
        .select(
            *SCENARIO_REGION,
            "end_yr",
            "yr",
            *COHORT,
            F.inline_outer(F.concat("kept", F.coalesce(derived, empty))),
        )
        .withColumns(
            {
                "overflowed": has_overflowed("persons"),
                "persons": to_count_or_null("persons"),
            }
        )
    )
