"""Helpers for reading feed tables as streams and running the jobs that consume them.

A job is a function that takes its input streams and a result store and returns a ``DataStreamWriter``.
Spark's checkpoint tracks which files a job has read. Each micro-batch upserts by key, so retries
after a failure are idempotent. Jobs use no watermark, because late-arriving edits must never be dropped.
"""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cohortcast.session import run_concurrently
from cohortcast.sources.inputs import Inputs
from cohortcast.sources.results import ResultStore
from cohortcast.sources.schemas import INPUT_SCHEMAS
from cohortcast.sources.workspace import clearing_up, materialize, create_work_folder

BYTES_PER_BATCH = 64 * 2**30
# Each micro-batch adds a load to its tables; recent loads are compacted once they exceed this threshold.
MOST_LOADS = 128

StreamingJob = Callable[..., DataStreamWriter]


def read_feed(spark: SparkSession, inbox: str, table: str) -> DataFrame:
    """Stream the Parquet files arriving in ``<inbox>/<table>`` with the table's declared schema."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[table]).option(
        "maxBytesPerTrigger", BYTES_PER_BATCH
    )
    return reader.parquet(f"{inbox}/{table}")


def build_batch_writer(
    changes: DataFrame,
    store: ResultStore,
    tables: Sequence[str],
    write_batch: Callable[[DataFrame], None],
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch of new or changed rows to ``write_batch``, which writes ``tables``.

    The checkpoint is stored alongside the tables and named after the first one.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with clearing_up():
            write_batch(batch_df)
        for name in tables:
            store.table(name).merge_recent(MOST_LOADS)

    writer = changes.writeStream.outputMode("update").foreachBatch(process_batch)
    return writer.option(
        "checkpointLocation", f"{store.folder}/checkpoints/{tables[0]}"
    )


def maintain_summary_table(
    changes: DataFrame,
    store: ResultStore,
    summarize: Callable[[DataFrame], DataFrame],
    *,
    table: str,
    history: str,
    group: Sequence[str],
    key: Sequence[str] | None = None,
    collapse: Callable[[DataFrame], DataFrame] = lambda history: history.distinct(),
) -> DataStreamWriter:
    """Incrementally maintain a summary ``table`` whose rows can be updated or retracted by late edits.

    Each micro-batch is appended to the ``history`` table, and every affected ``group`` is recomputed.
    The result replaces the group's rows or, if the table lacks the group columns, the rows with the same ``key``.
    ``summarize`` must be insensitive to duplicates, since a retried batch is appended again.
    During compaction, ``collapse`` reduces recent history to the rows that a summary may still need.
    """

    def write_batch(batch_df: DataFrame) -> None:
        # Stateful streams run with adaptive query execution disabled, so Spark ignores the rebalance hint.
        # Switch to the store's session, or every task would write a file to every partition.
        if batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "false":
            batch_df = materialize(batch_df, "batch", store.spark)
        affected_groups = store.table(history).append(batch_df).select(*group)
        summary = summarize(store.table(history).read_matching(affected_groups))
        store.table(table).replace(
            summary, key or group, scope=None if key else affected_groups
        )
        store.table(history).merge_recent(MOST_LOADS, collapse)

    return build_batch_writer(changes, store, [table], write_batch)


def count_distinct_row_ids(
    edits: DataFrame, key: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Compute a running ``row_count`` of distinct row ids per key and bitmap ``word`` of 64 consecutive ids.

    The state is one bit per id. Unlike ``dropDuplicates``, this aggregates before the shuffle, so a
    heavily duplicated row does not send all of its copies to a single task.
    """
    distinct_count = F.expr(
        "bit_count(bit_or(shiftleft(1L, int(row_id & 63)))) AS row_count"
    )
    return edits.groupBy(*key, F.shiftright("row_id", 6).alias("word")).agg(
        distinct_count, *extra_aggs
    )


def period_start(window_duration: str) -> Column:
    """Return the start of the UTC tumbling window that contains a row's ``loaded_at``."""
    return F.window("loaded_at", window_duration)["start"]


def start(
    job: StreamingJob,
    tables: Sequence[str],
    inbox: str,
    store: ResultStore,
    every: str | None = None,
) -> StreamingQuery:
    """Start a job on ``inbox`` with trigger interval ``every``. If unset, process the available data and stop."""
    writer = job(*[read_feed(store.spark, inbox, table) for table in tables], store)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.start()


def replay(
    job: StreamingJob, tables: Sequence[str], inputs: Inputs, num_chunks: int = 3
) -> ResultStore:
    """Replay the full history of ``tables`` through a job in arrival order and return its result store.

    The history is split into ``num_chunks`` of similar size, each written while the job processes the previous one.
    The job stops whenever it has caught up and restarts from its checkpoint, as it would under a scheduler.
    """
    spark = inputs.spark
    store = ResultStore.open(spark)
    inbox = create_work_folder(spark, "inbox")

    def write_chunk(table: str, arrival_filter: Column) -> None:
        inputs.raw(table).where(arrival_filter).write.mode("append").parquet(
            f"{inbox}/{table}"
        )

    def process_available() -> None:
        start(job, tables, inbox, store).awaitTermination()

    for index, arrival_filter in enumerate(
        _build_arrival_filters(inputs.raw(tables[0]), num_chunks)
    ):
        writes = [partial(write_chunk, table, arrival_filter) for table in tables]
        run_concurrently(spark, [process_available, *writes] if index else writes)
    process_available()
    return store


def _build_arrival_filters(rows: DataFrame, count: int) -> list[Column]:
    probs = [i / count for i in range(1, count)]
    cutoffs = (
        rows.agg(F.percentile_approx(F.unix_seconds("loaded_at"), probs, 100)).first()[
            0
        ]
        if probs
        else None
    )
    before_cutoffs = [
        F.col("loaded_at") < F.timestamp_seconds(F.lit(cutoff))
        for cutoff in sorted(set(cutoffs or []))
    ]
    return [
        ~earlier & later
        for earlier, later in pairwise([F.lit(False), *before_cutoffs, F.lit(True)])
    ]
