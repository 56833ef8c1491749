"""Tests for data skew: partitions stay balanced when most scenarios share a version or most runs share a scenario."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast import Inputs
from cohortcast.operators.assumptions import Assumptions
from cohortcast.plans.extracts import base_population_extract
from tests.tables import add_town


@pytest.fixture
def cluster(spark):
    """Return a session that simulates cluster-scale joins on small tables: no auto-broadcast and many partitions."""
    session = spark.newSession()
    settings = {
        "shuffle.partitions": 8,
        "autoBroadcastJoinThreshold": -1,
        "adaptive.autoBroadcastJoinThreshold": -1,
        "adaptive.coalescePartitions.enabled": False,
        "adaptive.advisoryPartitionSizeInBytes": "1k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    }
    for name, value in settings.items():
        session.conf.set(f"spark.sql.{name}", value)
    return session


def get_partition_sizes(df: DataFrame) -> list[int]:
    return (
        df.withColumn("task", F.spark_partition_id())
        .toArrow()["task"]
        .value_counts()
        .field("counts")
        .to_pylist()
    )


def test_extract_avoids_skew_when_scenarios_share_version_and_region(spark, tables):
    for dem_id in range(3000):
        tables.add("dem_scenarios", dem_id=dem_id)
    for age in range(50):
        tables.cell(10, age=age)
    sizes = get_partition_sizes(base_population_extract(spark, tables.write()))
    assert sum(sizes) == 3000 * 50 and max(sizes) <= sum(sizes) / 10


def test_assumption_joins_avoid_skew_when_most_runs_share_economic_scenario(
    cluster, tables
):
    add_town(tables)
    run_years_df = cluster.range(40_000, numPartitions=8).selectExpr(
        "id", "if(id % 5 = 0, id, 1) AS econ_id", "2016 AS yr"
    )
    assumptions = Assumptions(Inputs.from_folder(cluster, tables.write()))
    for join in (assumptions.with_year, assumptions.with_multipliers):
        assert (
            max(
                get_partition_sizes(
                    join(run_years_df).select("id", "income_multiplier")
                )
            )
            <= 40_000 / 4
        )
