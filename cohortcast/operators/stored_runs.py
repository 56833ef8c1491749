"""Aggregations and joins over the cells and flows of stored runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.domain import COHORT, RUN_REGION, RUN_REGION_YEAR
from cohortcast.functions.arithmetic import or_zero, total
from cohortcast.functions.components import is_mobile, net_migration
from cohortcast.functions.labels import lookup
from cohortcast.operators.edits import (
    has_complete_key,
    repartition_unless_skewed,
    latest,
)

TREND_MEASURES = ["population", "births", "deaths", "net_migration"]
EXPOSURE_FLOW_COLUMNS = ["deaths", "mig_dout", "mig_fout"]


def aggregate_cell_totals(
    cells: DataFrame, key: Sequence[str] = tuple(RUN_REGION_YEAR)
) -> DataFrame:
    """Count ``cells`` and sum their persons and households by ``key`` (default: run, region and year)."""
    return cells.groupBy(*key).agg(
        F.count("*").alias("cells"),
        total("persons").alias("persons"),
        total("households").alias("households"),
    )


def compute_population_trend(cells: DataFrame, flows: DataFrame) -> DataFrame:
    """Compute population and its components of change for each run, region and year that has cells."""
    flow_totals = flows.groupBy(*RUN_REGION_YEAR).agg(
        F.sum("new_born").alias("births"),
        F.sum("deaths").alias("deaths"),
        F.sum(net_migration()).alias("net_migration"),
    )
    return (
        cells.groupBy(*RUN_REGION_YEAR)
        .agg(F.sum("persons").alias("population"))
        .join(flow_totals, RUN_REGION_YEAR, "left")
        .select(
            *RUN_REGION_YEAR, *[or_zero(name).alias(name) for name in TREND_MEASURES]
        )
    )


def compute_population_shares(cells: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Sum ``persons`` per group and add each group's share (``ratio``) of the run, region and year total."""
    year_total = F.sum("persons").over(Window.partitionBy(*RUN_REGION_YEAR))
    group_totals = cells.groupBy(*RUN_REGION_YEAR, *group_cols).agg(
        total("persons").alias("persons")
    )
    return group_totals.withColumn("ratio", F.try_divide("persons", year_total))


def join_external_figures(
    yearly_df: DataFrame,
    scenario_id_col: str,
    measures: Sequence[str],
    external_figures: DataFrame,
    on: Sequence[str],
) -> DataFrame:
    """Join each run to its region's external figures for ``measures`` in all years, adding ``run_amount``.

    Each run and region has few years, which are collected into a map so the run's figures are computed only once.
    """
    measures_by_year = F.map_from_entries(
        F.collect_list(F.struct("yr", F.array(*measures)))
    )
    measure_index = lookup(
        "measure_name", {name: index for index, name in enumerate(measures)}
    )
    return (
        yearly_df.groupBy(*RUN_REGION, scenario_id_col)
        .agg(measures_by_year.alias("by_year"))
        .join(external_figures.where(F.col("measure_name").isin(*measures)), list(on))
        .withColumn(
            "run_amount", F.get(F.try_element_at("by_year", F.col("yr")), measure_index)
        )
        .drop("by_year")
    )


def exposure_edits(cell_edits: DataFrame, flow_edits: DataFrame) -> DataFrame:
    """Union both feeds under a common key, aligning each year's flows with its start-of-year mobile cells."""
    key = [*RUN_REGION_YEAR, *COHORT]
    cells = cell_edits.where(is_mobile()).withColumn("yr", F.try_add("yr", F.lit(1)))
    cells = cells.select(*key, "row_id", F.lit(False).alias("is_flow"), "persons")
    flows = flow_edits.select(
        *key, "row_id", F.lit(True).alias("is_flow"), *EXPOSURE_FLOW_COLUMNS
    )
    return cells.unionByName(flows, allowMissingColumns=True).where(
        has_complete_key(key)
    )


def get_flows_with_exposure(edits: DataFrame) -> DataFrame:
    """Return each current flow row with its ``exposure``, given the output of ``exposure_edits``.

    A single aggregation deduplicates both feeds and joins them, which would otherwise take three shuffles.
    """
    return (
        repartition_unless_skewed(edits, RUN_REGION)
        .groupBy(*RUN_REGION_YEAR, *COHORT)
        .agg(
            F.expr("bool_or(is_flow) AND bool_or(NOT is_flow) AS matched"),
            latest("persons", "exposure", among="NOT is_flow"),
            *[latest(name, among="is_flow") for name in EXPOSURE_FLOW_COLUMNS],
        )
        .where("matched")
        .drop("matched")
    )
