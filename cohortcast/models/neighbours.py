"""Approximate nearest-neighbour search for age profiles in other regions, at near-constant cost per profile.

A few random trees partition the profiles around pivots until every leaf is small enough to search by brute
force. The result is then refined with NN-descent (Dong, Charikar and Li, 2011): profiles that share a
neighbour are compared with each other until few of them find a closer one. Every group that a task
compares is bounded in size, and tasks emit only the pairs that improve on the current neighbours.
"""

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.domain import BASE_REGION
from cohortcast.functions.arrays import let
from cohortcast.models.profiles import squared_distance
from cohortcast.operators.skew import replicate_for_salts, with_salt
from cohortcast.sources.workspace import materialize

BRANCHING_FACTOR = 32
MEMBER_COLUMNS = ["point", "region_id", "shares", "known", "radius"]


@dataclass(frozen=True)
class SearchConfig:
    """Tuning parameters for the nearest-neighbour search.

    ``spare`` is the number of extra neighbours tracked to improve recall. NN-descent stops once the
    fraction of results updated in an iteration is at most ``settled``.
    """

    trees: int = 4
    leaf_rows: int = 1000
    spare: int = 11
    settled: float = 0.02


def nearest_profiles(
    profiles: DataFrame, count: int, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return each profile's ``count`` nearest neighbours in other regions, ranked by ``place``, with exact distances.

    Fewer are returned only if there are not enough candidates. Only a few of each set of identical profiles
    are searched, since the rest can only tie with them.
    """
    if config.leaf_rows < 2 * count:
        raise ValueError("a leaf must have room for twice the neighbours of a profile")
    profiles = materialize(profiles.select(*BASE_REGION, "shares"), "profiles")
    points = _limit_profiles_per_group(profiles, ["shares"], count).withColumn(
        "point", F.monotonically_increasing_id()
    )
    points = materialize(points, "points")
    tracked = count + config.spare
    graph = _top_k_matches(
        _compare(_build_leaves(points, count, config), tracked), ["point"], tracked
    )
    while True:
        graph = materialize(graph, "neighbours")
        update_rate = (
            graph.where(F.col("place") <= count)
            .agg(F.avg(F.col("fresh").cast("int")))
            .first()[0]
        )
        if (update_rate or 0) <= config.settled:
            return _expand_to_all_profiles(
                graph.where(F.col("place") <= count), points, profiles, count
            )
        candidates = _compare(_build_neighbourhoods(graph, points, tracked), tracked)
        graph = _top_k_matches(
            graph.drop("place")
            .withColumn("fresh", F.lit(False))
            .unionByName(candidates),
            ["point"],
            tracked,
        )


def _limit_profiles_per_group(
    profiles: DataFrame, group: Sequence[str], count: int
) -> DataFrame:
    """Keep up to ``2 * count`` profiles per group, with at most ``count`` from any one region."""
    region_window = Window.partitionBy(*group, "region_id").orderBy(
        "base_population_id"
    )
    group_window = Window.partitionBy(*group).orderBy(*BASE_REGION)
    return (
        profiles.withColumn("turn", F.row_number().over(region_window))
        .where(F.col("turn") <= count)
        .withColumn("turn", F.row_number().over(group_window))
        .where(F.col("turn") <= 2 * count)
        .drop("turn")
    )


def _build_leaves(points: DataFrame, count: int, config: SearchConfig) -> DataFrame:
    """Return each leaf's ``members``. Anchor profiles are added to every leaf so that none has only one region."""
    assigned = points.withColumn("branch", F.explode(F.lit(np.arange(config.trees))))
    for level in itertools.count():
        oversized = materialize(
            assigned.groupBy("branch").count().where(F.col("count") > config.leaf_rows),
            "crowded",
        )
        if oversized.isEmpty():
            break
        sample_window = Window.partitionBy("branch").orderBy(
            F.xxhash64("branch", *BASE_REGION)
        )
        pivots = (
            assigned.join(oversized, "branch")
            .withColumn("turn", F.row_number().over(sample_window))
            .where(
                f"turn <= {BRANCHING_FACTOR} AND turn <= 2 * count / {config.leaf_rows}"
            )
            .groupBy("branch")
            .agg(F.sort_array(F.collect_list("shares")).alias("pivots"))
        )
        sq_distances = F.transform(
            "pivots", lambda pivot: squared_distance("shares", pivot)
        )
        nearest = let(
            sq_distances, lambda values: F.array_position(values, F.array_min(values))
        )
        branch = F.when(F.isnull("pivots"), F.col("branch")).otherwise(
            F.xxhash64("branch", nearest)
        )
        assigned = assigned.join(
            materialize(pivots, "pivots"), "branch", "left"
        ).withColumn("branch", branch)
        assigned = materialize(assigned.drop("pivots"), f"level-{level}")

    initial_state = {"known": F.array().cast("array<long>"), "radius": F.lit(np.inf)}
    anchors = _limit_profiles_per_group(points, [], count).withColumns(initial_state)
    members = F.concat(
        F.collect_list(F.struct(*MEMBER_COLUMNS)),
        anchors.agg(F.collect_list(F.struct(*MEMBER_COLUMNS))).scalar(),
    )
    return (
        assigned.withColumns(initial_state)
        .groupBy("branch")
        .agg(members.alias("members"))
    )


def _build_neighbourhoods(
    graph: DataFrame, points: DataFrame, tracked: int
) -> DataFrame:
    """Group each profile with its neighbours and reverse neighbours as ``members``.

    To limit skew, a hub's reverse neighbours are salted and its neighbours are replicated for every salt.
    """
    reverse_neighbours = graph.selectExpr("other AS hub", "point")
    neighbours = graph.selectExpr(
        "point AS hub",
        "explode(if(place = 1, array(point, other), array(other))) AS point",
    )
    salt_counts = reverse_neighbours.groupBy("hub").agg(
        F.ceil(F.count("*") / (2 * tracked)).alias("slices")
    )
    salt_counts = materialize(salt_counts.where("slices > 1"), "hubs")
    search_state = graph.groupBy("point").agg(
        F.collect_list("other").alias("known"),
        F.when(F.count("*") == tracked, F.max("distance"))
        .otherwise(np.inf)
        .alias("radius"),
    )
    return (
        replicate_for_salts(neighbours.join(salt_counts, "hub", "left"))
        .unionByName(
            with_salt(reverse_neighbours.join(salt_counts, "hub", "left"), ["point"])
        )
        .join(materialize(points.join(search_state, "point"), "known"), "point")
        .groupBy("hub", "slice")
        .agg(F.collect_list(F.struct(*MEMBER_COLUMNS)).alias("members"))
    )


def _compare(groups: DataFrame, tracked: int) -> DataFrame:
    """For each group member, find the nearest other members that improve on its current neighbours."""

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            candidates = [
                _find_closer_neighbours(members.values, tracked)
                for members in batch["members"]
            ]
            yield pa.record_batch(
                [np.concatenate(column) for column in zip(*candidates)],
                ["point", "other", "distance"],
            )

    matches = groups.select("members").mapInArrow(
        compare_batches, "point long, other long, distance double"
    )
    return matches.withColumn("fresh", F.lit(True))


def _find_closer_neighbours(
    members: pa.StructArray, tracked: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, unique_idx = np.unique(members.field("point").to_numpy(), return_index=True)
    _, regions, shares, known, radii = members.take(unique_idx).flatten()
    shares = shares.flatten().to_numpy().reshape(len(ids), -1)
    regions = regions.to_numpy()
    centred = shares - shares.mean(axis=0)
    sq_norms = (centred**2).sum(axis=1)
    sq_distances = np.where(
        regions[:, None] == regions,
        np.inf,
        sq_norms[:, None] - 2 * centred @ centred.T + sq_norms,
    )

    known_ids = known.flatten().to_numpy()
    known_idx = np.minimum(np.searchsorted(ids, known_ids), len(ids) - 1)
    in_group = ids[known_idx] == known_ids
    sq_distances[
        known.value_parent_indices().to_numpy()[in_group], known_idx[in_group]
    ] = np.inf

    nearest = np.argpartition(sq_distances, min(tracked, len(ids)) - 1, axis=1)[
        :, :tracked
    ]
    query_idx, rank = np.nonzero(
        np.take_along_axis(sq_distances, nearest, axis=1)
        < radii.to_numpy()[:, None] ** 2
    )
    neighbour_idx = nearest[query_idx, rank]
    return (
        ids[query_idx],
        ids[neighbour_idx],
        np.linalg.norm(shares[query_idx] - shares[neighbour_idx], axis=1),
    )


def _top_k_matches(
    matches: DataFrame, query_key: Sequence[str], count: int
) -> DataFrame:
    by_distance = Window.partitionBy(*query_key).orderBy("distance", "other")
    deduplicated = matches.repartition(*query_key).dropDuplicates([*query_key, "other"])
    return deduplicated.withColumn("place", F.row_number().over(by_distance)).where(
        F.col("place") <= count
    )


def _expand_to_all_profiles(
    graph: DataFrame, points: DataFrame, profiles: DataFrame, count: int
) -> DataFrame:
    """Select each profile's top matches from the searched points with identical shares and their neighbours."""
    self_matches = points.selectExpr("point", "point AS other", "0D AS distance")
    neighbour_keys = points.selectExpr(
        "point other",
        "base_population_id neighbour_base_id",
        "region_id neighbour_region_id",
    )
    candidates = (
        graph.select(*self_matches.columns)
        .union(self_matches)
        .join(points.select("point", "shares"), "point")
    )
    candidates = materialize(
        candidates.drop("point").distinct().join(neighbour_keys, "other"), "offers"
    )
    matches = (
        profiles.join(candidates, "shares")
        .where("region_id <> neighbour_region_id")
        .drop("shares")
    )
    return _top_k_matches(matches, BASE_REGION, count).drop("other")
