"""Age profiles of regional base populations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.domain import BASE_REGION
from cohortcast.functions.arithmetic import ColumnOrName, or_zero, total
from cohortcast.functions.bands import MAX_BANDED_AGE, SENIOR_AGE, persons_by_work_band


def age_profiles(base_cells: DataFrame) -> DataFrame:
    """Compute total ``persons``, ``shares`` by work band and ``senior_share`` per version and region."""
    seniors = total(F.when(F.col("age") >= SENIOR_AGE, F.col("persons")))
    return (
        base_cells.where(
            (F.col("persons") > 0) & F.col("age").between(0, MAX_BANDED_AGE)
        )
        .groupBy(*BASE_REGION)
        .agg(
            F.sum("persons").alias("persons"),
            persons_by_work_band().alias("shares"),
            (seniors / F.sum("persons")).alias("senior_share"),
        )
        .withColumn(
            "shares",
            F.transform(
                "shares", lambda band_persons: or_zero(band_persons) / F.col("persons")
            ),
        )
    )


def squared_distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    diffs = F.zip_with(left, right, lambda a, b: a - b)
    return F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)
