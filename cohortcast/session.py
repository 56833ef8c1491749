"""Spark session tuning. These settings only affect performance and never override user configuration."""

import math
import re
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")

DEFAULTS = {
    # One run or version can dominate a table, so split skewed partitions even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A cell takes three bytes on disk and over a hundred in memory. Estimating from file size alone,
    # Spark would broadcast millions of cells.
    "spark.sql.sources.fileCompressionFactor": "20",
    # Each task writes to only a few partition directories, so concurrent writers avoid a sort by partition.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # Streaming state never expires, so store it on disk in RocksDB.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Small partitions keep all local cores busy on small tables. On a cluster they would create too many tasks.
LOCAL_DEFAULTS = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    # This threshold applies to runtime statistics, not size estimates.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
}

# Spark's default partition sizes (128 MB scan, 64 MB shuffle) would put many millions of cells or rates in one task.
SCAN_TASK_BYTES = 8 * 2**20
SHUFFLE_TASK_BYTES = 16 * 2**20
# Bytes of the largest input table per initial shuffle partition; AQE coalesces small partitions.
TABLE_BYTES_PER_PARTITION = 2**20
INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
SCAN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"

# Static settings that can only be set at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Spark regenerates the plan description after every stage, even with the UI disabled.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# In local mode, tasks run in the driver JVM, so tune GC for throughput rather than pause time.
LOCAL_STARTUP_SETTINGS = {
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with ``settings`` and apply the library defaults."""
    startup_settings = STARTUP_SETTINGS | (
        LOCAL_STARTUP_SETTINGS if LOCAL_MASTER_PATTERN.fullmatch(master or "") else {}
    )
    builder = SparkSession.builder.appName("cohortcast").config(
        map={**startup_settings, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply ``DEFAULTS``, plus ``LOCAL_DEFAULTS`` in local mode, to config keys that are not already set."""
    shuffle_defaults = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    for key, value in (
        DEFAULTS | (LOCAL_DEFAULTS | shuffle_defaults if is_local(spark) else {})
    ).items():
        if spark.conf.get(key, None) is None:
            _set_unless_overridden(spark, key, value)


def tune_parallelism(spark: SparkSession, table_bytes: int) -> None:
    """Scale parallelism with input table size to keep task size bounded. No-op for small tables."""
    if table_bytes <= SCAN_TASK_BYTES:
        return
    _set_unless_overridden(
        spark, "spark.sql.files.maxPartitionBytes", str(SCAN_TASK_BYTES)
    )
    _set_unless_overridden(
        spark,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
        str(SHUFFLE_TASK_BYTES),
    )
    ensure_min_shuffle_partitions(spark, table_bytes // TABLE_BYTES_PER_PARTITION)
    ensure_min_scan_partitions(spark, math.ceil(table_bytes / SCAN_TASK_BYTES))


def ensure_min_shuffle_partitions(spark: SparkSession, min_partitions: int) -> None:
    """Raise the initial shuffle partition count to at least ``min_partitions``."""
    if min_partitions > get_shuffle_partitions(spark):
        _set_unless_overridden(spark, INITIAL_PARTITIONS_KEY, str(min_partitions))


def ensure_min_scan_partitions(spark: SparkSession, min_partitions: int) -> None:
    """Scan large tables with at least ``min_partitions`` partitions, regardless of the maximum split size.

    A scan task buffers all of its output for a wide shuffle and spills whatever does not fit in memory.
    """
    if min_partitions > int(
        spark.conf.get(SCAN_PARTITIONS_KEY, None)
        or spark.sparkContext.defaultParallelism
    ):
        _set_unless_overridden(spark, SCAN_PARTITIONS_KEY, str(min_partitions))


def _set_unless_overridden(spark: SparkSession, key: str, value: str) -> None:
    """Set a config key only if it is unset or still has the value last set by this library."""
    tracking_key = f"cohortcast.suggested.{key}"
    if spark.conf.get(key, None) in (None, spark.conf.get(tracking_key, None)):
        spark.conf.set(key, value)
        spark.conf.set(tracking_key, value)


def is_local(spark: SparkSession) -> bool:
    return LOCAL_MASTER_PATTERN.fullmatch(spark.sparkContext.master) is not None


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(
        spark.conf.get(INITIAL_PARTITIONS_KEY, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
