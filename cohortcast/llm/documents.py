"""Shared helpers for document operators: reading tables, building join keys and adding computed columns."""

import gc
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from cohortcast.llm.ragged import slice_by_budget

# Sentinel for a null doc_id, so those rows sort last.
MAX_DOC_ID = 2**63 - 1
KEY = ["id", "text_hash"]

# Broadcast threshold for per-document attribute tables, measured by casting rows to strings.
BROADCAST_BYTES = 8 << 20
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4_000_000

Kernel = Callable[[pa.Array], Sequence[pa.Array | np.ndarray]]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def key_columns() -> list[Column]:
    """Return the document ``KEY`` columns, which distinguish texts even when ids are null or duplicated."""
    return [expr.alias(name) for name, expr in _key_expressions().items()]


def _key_expressions() -> dict[str, Column]:
    return dict(
        zip(
            KEY,
            [
                F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ID)),
                F.xxhash64("text"),
            ],
        )
    )


def join_by_key(docs: DataFrame, attributes: DataFrame, how: str) -> DataFrame:
    """Join documents to a materialized table with one row per ``KEY``; left and inner joins add its non-key columns.

    The table's size is computed first. Small tables are broadcast and large ones use a shuffle hash join, which
    avoids sorting document text.
    """
    struct_col = _unique_column_name(docs)
    conditions = [
        expr == F.col(struct_col)[name] for name, expr in _key_expressions().items()
    ]
    joined = docs.join(
        attributes.select(F.struct("*").alias(struct_col)).hint(
            _choose_join_strategy(attributes)
        ),
        conditions,
        how,
    )
    return _unpack_struct(
        joined,
        struct_col,
        [
            name
            for name in attributes.columns
            if name not in KEY and how in ("left", "inner")
        ],
    )


def _choose_join_strategy(df: DataFrame) -> str:
    size_bytes = (
        df.agg(F.sum(F.octet_length(F.struct("*").cast("string")))).first()[0] or 0
    )
    return "broadcast" if size_bytes <= BROADCAST_BYTES else "shuffle_hash"


def with_arrow_columns(
    df: DataFrame, source: Column, schema: str, kernel: Kernel, budget: int = 1 << 20
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``kernel`` to Arrow batches of ``source``.

    Each kernel call receives up to ``budget`` text bytes or list elements, or a single oversized row, so its
    memory usage is independent of partition size. Other columns stay in the JVM.
    """
    conf = df.sparkSession.conf
    result_schema = StructType.fromDDL(schema)
    if conf.get(ARROW_BATCH_SETTING, None) is None:
        conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    fields = list(to_arrow_type(result_schema))

    def apply_kernel(batch: pa.Array) -> pa.Array:
        columns = [
            pa.array(column).cast(field.type)
            for column, field in zip(kernel(batch), fields)
        ]
        return pa.StructArray.from_arrays(columns, fields=fields)

    @F.arrow_udf(result_schema)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _release_unused_memory(collect=True)
        for batch in batches:
            yield from map(apply_kernel, split_batch(batch, budget))
            _release_unused_memory()

    # Marked nondeterministic only to stop the optimizer from inlining the UDF into a later filter and running it twice.
    struct_col = _unique_column_name(df)
    return _unpack_struct(
        df.withColumn(struct_col, compute.asNondeterministic()(source)),
        struct_col,
        result_schema.names,
    )


def split_batch(batch: pa.Array, budget: int) -> Iterator[pa.Array]:
    """Split a batch into row slices of at most ``budget`` bytes or elements. An oversized row gets its own slice."""
    return (
        batch[row_slice] for row_slice in slice_by_budget(_row_sizes(batch), budget)
    )


def _release_unused_memory(collect: bool = False) -> None:
    """Return unused memory to the OS so reused workers do not retain their peak NumPy and Arrow allocations.

    Using the system allocator for both libraries lets them share freed memory and release the remainder.
    """
    if collect:
        gc.collect()
    pa.set_memory_pool(pa.system_memory_pool())
    pa.system_memory_pool().release_unused()


def _row_sizes(batch: pa.Array) -> np.ndarray:
    if pa.types.is_struct(batch.type):
        return sum(_row_sizes(field) for field in batch.flatten())
    length_fn = (
        pc.list_value_length if pa.types.is_list(batch.type) else pc.binary_length
    )
    return length_fn(batch).fill_null(0).to_numpy()


def _unique_column_name(df: DataFrame) -> str:
    name = "_added"
    while name in map(str.lower, df.columns):
        name += "_"
    return name


def _unpack_struct(
    df: DataFrame, struct_col: str, field_names: Sequence[str]
) -> DataFrame:
    return df.withColumns({name: F.col(struct_col)[name] for name in field_names}).drop(
        struct_col
    )
