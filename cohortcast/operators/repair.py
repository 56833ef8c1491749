"""Impute missing and out-of-range rates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.domain import COHORT
from cohortcast.functions.labels import first_matching_label

KEPT = "kept"


def repair(rates: DataFrame, version_key: Sequence[str]) -> DataFrame:
    """Impute rates, returning one row per version, cohort and year from the version's first year to its last.

    A ``given_rate`` from 0 to 1 is valid and is kept as the ``rate``. Any other is linearly interpolated between the
    cohort's nearest valid years, forward- or back-filled if only one side has a valid year, or else left null.
    ``status`` records which applied. Rates that are not kept get their version's latest ``loaded_at``.

    ``rates`` must contain only current rows with valid cohorts and years, which bounds the size of a version.
    No shuffle is needed if the input is already partitioned by version.
    """
    version_window = Window.partitionBy(*version_key)
    by_year = F.map_from_entries(
        F.collect_list(F.struct("yr", F.struct("rate", "loaded_at")))
    )
    cohort_years = (
        rates.groupBy(*version_key, *COHORT)
        .agg(
            by_year.alias("by_year"),
            F.min(F.min("yr")).over(version_window).alias("first_yr"),
            F.max(F.max("yr")).over(version_window).alias("last_yr"),
            F.max(F.max("loaded_at")).over(version_window).alias("changed_at"),
            F.expr(
                "sort_array(collect_list(if(rate BETWEEN 0 AND 1, struct(yr, rate), NULL))) AS sound"
            ),
        )
        .withColumn("yr", F.explode(F.sequence("first_yr", "last_yr")))
        .withColumns(
            {
                "given": F.try_element_at("by_year", F.col("yr")),
                "before": F.expr(
                    "try_element_at(filter(sound, other -> other.yr <= yr), -1)"
                ),
                "after": F.expr(
                    "try_element_at(filter(sound, other -> other.yr > yr), 1)"
                ),
            }
        )
    )
    is_valid = F.expr("before.yr = yr")
    interpolated_rate = F.expr(
        "before.rate + (after.rate - before.rate) * (yr - before.yr) / (after.yr - before.yr)"
    )
    nearest_rate = F.coalesce("before.rate", "after.rate")
    status_conditions = {
        KEPT: is_valid,
        "interpolated": interpolated_rate.isNotNull(),
        "carried": nearest_rate.isNotNull(),
    }
    return cohort_years.select(
        *[*version_key, "yr", *COHORT],
        F.col("given.rate").alias("given_rate"),
        F.coalesce(interpolated_rate, nearest_rate).alias("rate"),
        first_matching_label(status_conditions, "unrepaired").alias("status"),
        F.when(is_valid, F.col("given.loaded_at"))
        .otherwise(F.col("changed_at"))
        .alias("loaded_at"),
    )
