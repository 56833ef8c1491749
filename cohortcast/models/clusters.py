"""K-means clustering of age profiles, deterministic regardless of input partitioning.

Centroids are initialized from equal-sized buckets ordered by senior share, so the result is never worse
than that baseline. Each iteration is one aggregation and only the centroids are collected to the driver.
They are summed as decimals, which makes them independent of row order.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.arithmetic import or_zero
from cohortcast.functions.bands import WORK_BANDS
from cohortcast.models.profiles import squared_distance
from cohortcast.operators.skew import with_preceding_aggregates
from cohortcast.sources.workspace import materialize

MAX_ITERATIONS = 200
# Profiles within this squared distance of their centroid are treated as equal to it.
SQUARED_DISTANCE_TOLERANCE = 1e-28

Centroid = list[float]


class Cluster(NamedTuple):
    """Cluster summary after one iteration; ``newcomers`` counts the profiles reassigned from other clusters."""

    number: int
    size: int
    newcomers: int
    mean: Centroid


def cluster_profiles(
    profiles: DataFrame, num_clusters: int, tolerance: float = 0.01
) -> DataFrame:
    """Add each profile's ``cluster_no`` and its ``distance`` to the cluster centroid.

    Iteration stops once the fraction of profiles closer to another centroid is at most ``tolerance``.
    """
    profiles = materialize(profiles, "profiles")
    centroids = [
        cluster.mean
        for cluster in _summarize_clusters(
            _bucket_by_senior_share(profiles, num_clusters), F.lit(True)
        )
    ]
    if not centroids:
        return profiles.withColumns({"cluster_no": F.lit(0), "distance": F.lit(0.0)})

    # When ``previous`` is set, ``centroids`` holds the means of the clusters assigned using ``previous``.
    previous: list[Centroid] | None = None
    for _ in range(MAX_ITERATIONS):
        is_reassigned = (
            F.col("cluster_no") != _nearest_centroid_id(previous)
            if previous
            else F.lit(True)
        )
        clusters = _summarize_clusters(
            profiles.withColumn("cluster_no", _nearest_centroid_id(centroids)),
            is_reassigned,
        )
        if previous and sum(c.newcomers for c in clusters) <= tolerance * sum(
            c.size for c in clusters
        ):
            distance = F.sqrt(
                squared_distance(
                    "shares", _centroids_literal(centroids)[F.col("cluster_no")]
                )
            )
            return profiles.withColumn(
                "cluster_no", _nearest_centroid_id(previous)
            ).withColumn("distance", distance)
        previous, centroids = [centroids[c.number] for c in clusters], [
            c.mean for c in clusters
        ]
        if len(centroids) < num_clusters and (
            outlier := _farthest_profile(profiles, centroids)
        ):
            previous, centroids = None, [*centroids, outlier]
    raise RuntimeError(f"the clusters did not settle in {MAX_ITERATIONS} passes")


def _centroids_literal(centroids: list[Centroid]) -> Column:
    arrays = (
        f"array({', '.join(f'{share!r}D' for share in centroid)})"
        for centroid in centroids
    )
    return F.expr(f"array({', '.join(arrays)})")


def _nearest_centroid(centroids: list[Centroid]) -> Column:
    def distance_with_id(centroid: Column, centroid_id: Column) -> Column:
        return F.struct(
            squared_distance("shares", centroid).alias("gap"),
            centroid_id.alias("number"),
        )

    return F.array_min(F.transform(_centroids_literal(centroids), distance_with_id))


def _nearest_centroid_id(centroids: list[Centroid]) -> Column:
    return _nearest_centroid(centroids)["number"]


def _summarize_clusters(assigned: DataFrame, is_reassigned: Column) -> list[Cluster]:
    sums = ", ".join(
        f"sum(CAST(shares[{band}] AS decimal(18, 17)))"
        for band in range(len(WORK_BANDS))
    )
    totals = assigned.groupBy("cluster_no").agg(
        F.count("*"), F.count_if(is_reassigned), F.expr(f"array({sums})")
    )
    return sorted(
        Cluster(
            cluster_no,
            size,
            num_reassigned,
            [float(band_sum / size) for band_sum in band_sums],
        )
        for cluster_no, size, num_reassigned, band_sums in totals.collect()
    )


def _bucket_by_senior_share(profiles: DataFrame, num_buckets: int) -> DataFrame:
    """Split profiles into buckets of roughly equal size by senior share. Ties go to the same bucket."""
    quantized = profiles.withColumn(
        "grade", (F.col("senior_share") * 2**30).cast("long")
    )
    ranked = with_preceding_aggregates(
        quantized.groupBy("grade").count(),
        [],
        F.col("grade"),
        {"below": (F.sum, F.col("count"))},
    )
    bucket = (or_zero("below") * num_buckets / max(profiles.count(), 1)).cast("int")
    return quantized.join(ranked.select("grade", bucket.alias("cluster_no")), "grade")


def _farthest_profile(
    profiles: DataFrame, centroids: list[Centroid]
) -> Centroid | None:
    """Return the farthest profile to reseed an empty cluster, or None if every profile equals a centroid."""
    sq_distance, shares = profiles.agg(
        F.max(F.struct(_nearest_centroid(centroids)["gap"], "shares"))
    ).first()[0]
    return shares if sq_distance > SQUARED_DISTANCE_TOLERANCE else None
