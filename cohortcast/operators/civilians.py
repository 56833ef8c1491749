"""Population inputs for the economic models: civilians by age band, and military personnel."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.domain import BASE_REGION, COHORT, RUN_REGION, WORK_GROUP
from cohortcast.functions.arithmetic import total
from cohortcast.functions.bands import INCOME_BANDS, WORK_BANDS, age_band, ages_of
from cohortcast.functions.components import is_household
from cohortcast.operators.scenarios import get_linked_runs
from cohortcast.operators.skew import broadcast_if_small, prepare_for_skew_join
from cohortcast.sources.inputs import Inputs

ECONOMY_YEAR = ["run_id", "econ_id", "region_id", "yr"]


def civilian_cells(
    inputs: Inputs,
    cells: DataFrame,
    runs: DataFrame,
    run_regions: DataFrame | None = None,
) -> DataFrame:
    """Return the household and military cells of linked ``runs``, with their work band and economic scenario.

    ``persons`` is household residents minus the base population's active-duty personnel.
    The military counts come from the same join, so no economic job scans the cells twice: a cell in
    military quarters looks up the personnel in its cohort's military families.

    Age is excluded from the join key and looked up in a map afterwards. Adjacent ages therefore land in
    the same partition, compress well, and can be aggregated by band without another shuffle.

    If the cells are already partitioned by run and region, pass any DataFrame that covers all their runs
    and regions as ``run_regions``. The personnel counts are then shuffled instead of the cells.
    """
    in_household = is_household()
    join_key = [*BASE_REGION, "race_ethn", "sex"]
    personnel = (
        inputs.base_cells(together=join_key)
        .where(in_household)
        .groupBy(*join_key, "mildep")
        .agg(
            F.expr("map_from_entries(collect_list((age, persons - not_mil))) AS by_age")
        )
        .groupBy(*join_key)
        .agg(F.expr("map_from_entries(collect_list((mildep, by_age))) AS personnel"))
    )
    cells = cells.where(F.col("gq_type").isin("HHP", "MIL"))
    cells = cells.withColumn(
        "mildep", F.when(in_household, F.col("mildep")).otherwise("Y")
    )
    runs = runs.select("run_id", "econ_id", "base_population_id")
    if run_regions is None:
        joined = cells.join(broadcast_if_small(runs), "run_id").join(
            prepare_for_skew_join(personnel), join_key, "left"
        )
    else:
        joined = _join_personnel(
            cells,
            personnel,
            run_regions.select(*RUN_REGION).distinct().join(runs, "run_id"),
        )
    return joined.withColumn("on_duty", F.expr("personnel[mildep][age]")).select(
        *[*ECONOMY_YEAR, "base_population_id", *COHORT],
        F.coalesce(age_band("age", WORK_BANDS), F.lit("")).alias("age_cat"),
        F.when(in_household, F.col("persons") - F.col("on_duty")).alias("persons"),
        in_household.alias("has_households"),
        (~in_household).alias("has_military"),
        F.when(~in_household, F.col("persons")).alias("mil_gc_pop"),
        F.when(~in_household, F.col("on_duty")).alias("mil_hh_pop"),
    )


def _join_personnel(
    cells: DataFrame, personnel: DataFrame, run_regions: DataFrame
) -> DataFrame:
    """Join the cells of each run and region to a single row holding all personnel counts for its base region.

    These rows are mostly zeros and far larger in memory than their shuffle size, so they are never broadcast.
    """
    by_group = F.expr(
        "map_from_entries(collect_list(((race_ethn, sex), personnel))) AS by_group"
    )
    personnel_by_region = prepare_for_skew_join(
        personnel.groupBy(*BASE_REGION).agg(by_group)
    )
    personnel_by_run = run_regions.join(
        personnel_by_region.hint("merge"), BASE_REGION, "left"
    )
    joined = cells.join(personnel_by_run.hint("merge"), RUN_REGION)
    return joined.withColumn("personnel", F.expr("by_group[struct(race_ethn, sex)]"))


def read_civilian_cells(inputs: Inputs) -> DataFrame:
    """Return ``civilian_cells`` for the stored population of all linked runs."""
    return civilian_cells(
        inputs,
        inputs.stored_cells(),
        get_linked_runs(inputs),
        inputs.raw("run_population"),
    )


def population_by_band(civilians: DataFrame) -> DataFrame:
    """Aggregate cells by region, year, work band, sex and race; ``age`` is the group's minimum age."""
    # Each run has one base version, so grouping by it too just lets Spark reuse the existing partitioning.
    bands = civilians.groupBy(*ECONOMY_YEAR, *WORK_GROUP, "base_population_id").agg(
        F.min("age").alias("age"),
        F.sum("persons").alias("persons"),
        F.expr("count_if(has_households AND persons IS NULL) AS skipped_cells"),
        *_residence_totals(),
    )
    return bands.drop("base_population_id")


def aggregate_population_by_year(
    civilians: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Aggregate cells or bands by region and year; ``adults`` maps each income band to its civilian count."""
    adult_entries = (
        f"'{band}', sum(if(age BETWEEN {ages_of(band)[0]} AND {ages_of(band)[-1]}, persons, NULL))"
        for band in INCOME_BANDS
    )
    by_year = civilians.groupBy(*ECONOMY_YEAR)
    return by_year.agg(
        F.expr(f"map({', '.join(adult_entries)}) AS adults"),
        *_residence_totals(),
        *extra_aggs,
    )


def _residence_totals() -> list[Column]:
    flags = [F.bool_or(name).alias(name) for name in ("has_households", "has_military")]
    return flags + [total(name).alias(name) for name in ("mil_gc_pop", "mil_hh_pop")]
