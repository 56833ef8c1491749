"""Parquet tables with atomic, retry-safe writes.

Each write creates a new numbered *load*, which becomes visible only once its commit marker exists::

    <table>/rows/load=3/yr=2012/block=0/...    data files of load 3
    <table>/replaces/load=3/...                keys whose earlier rows it replaces
    <table>/commits/3-replace-run_id           commit marker

A failed write therefore leaves the table unchanged, a retry creates no duplicates, and replacing one
run or year does not rewrite the others. Partition overwrite by run and year would need millions of small
files and is not atomic. Files are never deleted. Each table supports one writer at a time.
"""

from collections.abc import Callable, Collection, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortcast.operators.skew import (
    FILTER_VALUES,
    fits_broadcast,
    split_by_bloom_filter,
)
from cohortcast.sources.workspace import Folder

# Each block partition holds 2 ** 10 consecutive ids.
BLOCK_BITS = 10


def get_block_id(id_column: str) -> Column:
    """Return the block partition number for an id column."""
    return F.shiftright(id_column, BLOCK_BITS)


def _drop_replaced_rows(
    rows: DataFrame, replaced_keys: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Drop rows whose ``key`` was replaced by a later load."""

    def filter_current(df: DataFrame, latest_df: DataFrame) -> DataFrame:
        return (
            df.join(latest_df, list(key), "left")
            .where("load >= coalesce(replaced_in, 0)")
            .drop("replaced_in")
        )

    latest_loads = replaced_keys.groupBy(*key).agg(F.max("load").alias("replaced_in"))
    if fits_broadcast(replaced_keys):
        return filter_current(rows, F.broadcast(latest_loads))
    candidate_rows, unaffected_rows = split_by_bloom_filter(
        rows, replaced_keys.select(*key)
    )
    return unaffected_rows.unionByName(filter_current(candidate_rows, latest_loads))


class TableCommit(NamedTuple):
    """A single write: an append, an overwrite, a replace by ``key``, or a merge.

    A merge compacts and supersedes all loads since the previous merge or overwrite.
    """

    number: int
    mode: str
    key: tuple[str, ...]


class SavedTable:
    """A table stored at ``path``. Rows are cast to the declared ``schema`` on write."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        cluster_by: str | None = None,
        partition_by: Sequence[str] = (),
    ):
        """``cluster_by`` is an id column used to assign rows to block partitions and sort them."""
        self.spark = spark
        self.path = path
        self.types = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(schema)
        }
        self.folders = [*partition_by, *(["block"] if cluster_by else [])]
        self._cluster_by = cluster_by

    def exists(self) -> bool:
        return bool(self._live_loads())

    def read(self, **choices: Collection[int]) -> DataFrame:
        """Read the current snapshot, optionally filtered by column values, e.g. ``read(yr=[2015, 2020])``.

        Filtering on the ``cluster_by`` id or a partition column enables partition pruning.
        """
        return self._read(self._live_loads(), choices)

    def read_around(self, keys: DataFrame) -> DataFrame:
        """Read a superset of the rows matching ``keys``, using partition pruning and data skipping.

        Within the matching partitions, Parquet skips row groups and pages using an IN filter for a few ``cluster_by``
        ids, or a min/max range filter for many. Only partition values and those ids are collected to the driver.
        """
        id_col = self._cluster_by if self._cluster_by in keys.columns else None
        keys = self._with_block(keys) if id_col else keys
        partition_aggs = [
            F.collect_set(name).alias(name)
            for name in self.folders
            if name in keys.columns
        ]
        filters = keys.agg(*partition_aggs).first().asDict() if partition_aggs else {}
        if not id_col:
            return self.read(**filters)
        ids = [
            row[id_col]
            for row in keys.select(id_col).distinct().take(FILTER_VALUES + 1)
        ]
        if len(ids) <= FILTER_VALUES:
            return self.read(**filters, **{id_col: ids})
        return self.read(**filters).where(
            F.col(id_col).between(*keys.agg(F.min(id_col), F.max(id_col)).first())
        )

    def read_matching(self, keys: DataFrame) -> DataFrame:
        """Read the rows that match a row of ``keys``, using all of its columns as the join key."""
        if not self.exists():
            return self._empty()
        rows = self.read_around(keys)
        distinct_keys = keys.distinct()
        if fits_broadcast(distinct_keys):
            return rows.join(F.broadcast(distinct_keys), keys.columns, "left_semi")
        candidate_rows, _ = split_by_bloom_filter(rows, keys)
        # Use an inner join because Spark would push a semi join below the Bloom filter.
        return candidate_rows.join(distinct_keys, keys.columns)

    def gather(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows by the partition columns: a small partition goes to one task and a large one is split."""
        if not self.folders:
            return rows
        rebalanced = self._with_block(rows).hint("rebalance", *self.folders)
        return (
            rebalanced.sortWithinPartitions(self._cluster_by)
            if self._cluster_by
            else rebalanced
        )

    def append(self, rows: DataFrame) -> DataFrame:
        """Append ``rows`` and return the written rows."""
        return self._commit(self._write(self.gather(rows), "append"))

    def replace(
        self,
        rows: DataFrame,
        by: Sequence[str],
        scope: DataFrame | None = None,
        gathered: bool = False,
    ) -> DataFrame:
        """Upsert ``rows``, replacing all existing rows with the same ``by`` key, and return the written rows.

        Keys must not be null. ``scope``, if given, lists all keys to replace, including those with
        no new rows. Set ``gathered`` to skip the shuffle when the rows are already partitioned for writing.
        """
        rows = rows if gathered else self.gather(rows)
        if not self.exists():
            return self._commit(self._write(rows, "append"))
        load = self._write(rows, "replace", by)
        self._write_keys(load, self._rows_of(load) if scope is None else scope)
        return self._commit(load)

    def overwrite(self, rows: DataFrame, gathered: bool = False) -> DataFrame:
        """Overwrite the whole table with ``rows`` and return the written rows."""
        return self._commit(
            self._write(rows if gathered else self.gather(rows), "overwrite")
        )

    def compact(self) -> None:
        """Compact the table into a single load so that readers skip the earlier ones."""
        if len(self._live_loads()) > 1:
            self.overwrite(self.read())

    def merge_recent(
        self,
        most_loads: int,
        collapse: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        """Compact the loads since the last merge into one, once there are more than ``most_loads`` of them.

        The cost scales with those loads; older data is untouched. A full rewrite happens only when merges also
        exceed ``most_loads`` or the replacement keys differ. ``collapse`` may drop rows that no reader needs.
        """
        loads = self._live_loads()
        recent_loads = [load for load in loads if load.mode in ("append", "replace")]
        if len(recent_loads) <= most_loads:
            return
        replace_loads = [load for load in recent_loads if load.key]
        key = replace_loads[0].key if replace_loads else ()
        if len(loads) - len(recent_loads) > most_loads or any(
            load.key != key for load in replace_loads
        ):
            self.overwrite(collapse(self.read()))
            return
        merge = self._write(
            self.gather(collapse(self._read(recent_loads, {}))), "merge", key
        )
        if key:
            self._write_keys(
                merge,
                self._scan(
                    "replaces", replace_loads, {name: self.types[name] for name in key}
                ),
            )
        self._commit(merge)

    def _read(
        self, loads: Sequence[TableCommit], choices: dict[str, Collection[int]]
    ) -> DataFrame:
        if not loads:
            return self._empty()
        if self._cluster_by in choices:
            choices["block"] = {
                cluster_id >> BLOCK_BITS for cluster_id in choices[self._cluster_by]
            }
        rows = self._scan(
            "rows",
            loads,
            self.types | ({"block": "bigint"} if self._cluster_by else {}),
        )
        for name, values in choices.items():
            rows = rows.where(F.col(name).isin(list(values)))
        for key in sorted({load.key for load in loads if load.key}):
            replace_loads = [load for load in loads if load.key == key]
            replaced_keys = self._scan(
                "replaces", replace_loads, {name: self.types[name] for name in key}
            )
            rows = _drop_replaced_rows(rows, replaced_keys, key)
        return rows.select(*self.types)

    def _empty(self) -> DataFrame:
        null_exprs = [
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in self.types.items()
        ]
        return self.spark.range(1).limit(0).selectExpr(*null_exprs)

    def _typed(self, columns: Iterable[str]) -> list[Column]:
        return [
            F.expr(f"CAST({name} AS {self.types[name]}) AS {name}") for name in columns
        ]

    def _with_block(self, rows: DataFrame) -> DataFrame:
        return (
            rows.withColumn("block", get_block_id(self._cluster_by))
            if self._cluster_by
            else rows
        )

    def _live_loads(self) -> list[TableCommit]:
        markers = (
            name.split("-")
            for name in Folder(self.spark, f"{self.path}/commits").names()
        )
        loads = sorted(
            TableCommit(int(number), mode, tuple(key)) for number, mode, *key in markers
        )
        last_overwrite = max(
            (load.number for load in loads if load.mode == "overwrite"), default=0
        )
        last_merge = max(
            (load.number for load in loads if load.mode == "merge"), default=0
        )
        candidate_loads = [load for load in loads if load.number >= last_overwrite]
        return [
            load
            for load in candidate_loads
            if load.mode in ("overwrite", "merge") or load.number > last_merge
        ]

    def _scan(
        self, subdir: str, loads: Sequence[TableCommit], column_types: dict[str, str]
    ) -> DataFrame:
        schema = ", ".join(
            f"{name} {dtype}"
            for name, dtype in (column_types | {"load": "int"}).items()
        )
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.path}/{subdir}"
        )
        return reader.parquet(
            *[f"{self.path}/{subdir}/load={load.number}" for load in loads]
        )

    def _rows_of(self, load: TableCommit) -> DataFrame:
        return self._scan("rows", [load], self.types).select(*self.types)

    def _write(
        self, gathered: DataFrame, mode: str, key: Sequence[str] = ()
    ) -> TableCommit:
        # Never reuse a failed load's number, so its orphaned files cannot end up in the next load.
        used_numbers = [
            int(name.removeprefix("load="))
            for name in Folder(self.spark, f"{self.path}/rows").names()
        ]
        load = TableCommit(max(used_numbers, default=0) + 1, mode, tuple(key))
        rows = self._with_block(gathered).select(
            *self._typed(self.types), *(["block"] if self._cluster_by else [])
        )
        rows.write.partitionBy(*self.folders).parquet(
            f"{self.path}/rows/load={load.number}"
        )
        return load

    def _write_keys(self, load: TableCommit, rows: DataFrame) -> None:
        rows.select(*self._typed(load.key)).distinct().write.parquet(
            f"{self.path}/replaces/load={load.number}"
        )

    def _commit(self, load: TableCommit) -> DataFrame:
        Folder(self.spark, f"{self.path}/commits").mark(
            "-".join([str(load.number), load.mode, *load.key])
        )
        return self._rows_of(load)
