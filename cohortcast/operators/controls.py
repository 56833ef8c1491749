"""Adjust model outputs to match external control totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.domain import CELL, RUN_REGION_YEAR, SCENARIO_REGION
from cohortcast.functions.arithmetic import headcount
from cohortcast.functions.arrays import array_sum, let
from cohortcast.sources.workspace import materialize

FACTOR_STEPS = 1024
MAX_FACTOR = 8


def apportion(cells: DataFrame) -> DataFrame:
    """Allocate each region-year's integer ``target`` across its cells using the largest remainder method.

    Quotas use exact arithmetic, so ``controlled`` sums to the target and ties are broken
    deterministically. Each window partition holds the cells of only one region and year.
    """
    year_window = Window.partitionBy(*RUN_REGION_YEAR)
    rank_window = year_window.orderBy(F.desc("remainder"), *CELL)
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    unallocated = F.col("target") - F.sum("quota").over(unbounded_window)
    return (
        cells.withColumn("stored", F.sum("persons").over(year_window))
        .withColumn(
            "claim",
            F.col("persons").cast("decimal(19, 0)")
            * F.col("target").cast("decimal(19, 0)"),
        )
        .withColumns(
            {
                "quota": F.expr("claim div stored"),
                "remainder": F.expr("bigint(claim % stored)"),
            }
        )
        .withColumn(
            "controlled",
            F.col("quota")
            + (F.row_number().over(rank_window) <= unallocated).cast("int"),
        )
    )


def rake(
    regions: DataFrame, group_key: Sequence[str], num_bands: int, num_iterations: int
) -> DataFrame:
    """Fit each group to its regional targets and its own age distribution by iterative proportional fitting.

    Each row is a region with its ``target`` and ``persons``, an array with one count or null per band.
    The result adds the array ``fitted``. A fitted value is persons * band factor * region factor, and
    the region factor is derived from the row itself. Each iteration therefore only sums the bands
    across regions, which is a partial aggregation: no group is collected into a single task.
    """

    def sum_by_band(name: str) -> Column:
        return F.expr(
            f"array({', '.join(f'sum({name}[{band}])' for band in range(num_bands))})"
        )

    def apply_factors(factors: DataFrame) -> DataFrame:
        return regions.join(factors, list(group_key)).withColumn("fitted", fitted)

    fitted = F.aggregate(
        F.zip_with("persons", "factors", lambda persons, factor: persons * factor),
        F.lit(0.0),
        lambda acc, scaled: F.coalesce(acc + scaled, acc),
        lambda total: F.zip_with(
            "persons", "factors", lambda n, factor: n * factor * F.col("target") / total
        ),
    )
    band_targets = F.transform(
        "reached", lambda persons: persons / array_sum("reached") * F.col("target")
    )
    rescaled = F.transform(
        "factors",
        lambda factor, band: factor * F.col("goals")[band] / F.col("reached")[band],
    )

    regions = materialize(regions, "raking")
    factors = (
        regions.groupBy(*group_key)
        .agg(sum_by_band("persons").alias("reached"), F.sum("target").alias("target"))
        .withColumn("goals", band_targets)
        .select(
            *group_key,
            "goals",
            F.zip_with("goals", "reached", lambda target, n: target / n).alias(
                "factors"
            ),
        )
    )
    for _ in range(num_iterations - 1):
        sums = (
            apply_factors(factors)
            .groupBy(*group_key, "goals", "factors")
            .agg(sum_by_band("fitted").alias("reached"))
        )
        factors = materialize(
            sums.select(*group_key, "goals", rescaled.alias("factors")),
            "raking-factors",
        )
    return apply_factors(factors).drop("goals", "factors")


def calibrate_in_migration(cells: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the smallest domestic in-migration ``factor`` at which each region reaches its ``target``.

    ``cells`` are mobile cells with their rates. Net migration is non-decreasing in the factor, so
    each region is solved by binary search using an array of its cohorts, all regions in one pass.
    """
    persons = F.greatest("persons", F.lit(0))

    def compute_flow(rate: str) -> Column:
        return headcount(persons, F.greatest(rate, F.lit(0.0)))

    def compute_net_migration(step: Column) -> Column:
        in_migrants = let(
            step / FACTOR_STEPS,
            lambda factor: array_sum("inflows", lambda n: headcount(n, factor)),
        )
        return F.col("other_flows") + in_migrants

    def advance_lower_bound(lower_bound: Column, stride: Column) -> Column:
        is_below_target = compute_net_migration(lower_bound + stride - 1) < F.col(
            "target"
        )
        return F.when(is_below_target, lower_bound + stride).otherwise(lower_bound)

    max_step = FACTOR_STEPS * MAX_FACTOR
    strides = [max_step >> shift for shift in range(1, max_step.bit_length())] + [1]
    return (
        cells.groupBy(*SCENARIO_REGION, F.col("start_yr").alias("yr"))
        .agg(
            F.collect_list(persons * F.greatest("din", F.lit(0.0))).alias("inflows"),
            F.sum(
                compute_flow("fin") - compute_flow("dout") - compute_flow("fout")
            ).alias("other_flows"),
        )
        .join(targets, ["region_id", "yr"])
        .withColumn("step", F.aggregate(F.lit(strides), F.lit(0), advance_lower_bound))
        .withColumns(
            {
                "factor": F.col("step") / FACTOR_STEPS,
                "net_migration": compute_net_migration(F.col("step")),
            }
        )
        .withColumn("reached", F.col("net_migration") >= F.col("target"))
    )
