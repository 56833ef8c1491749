"""Temporary working directories on storage shared by all executors."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from cohortcast.session import is_local

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Cleanup callbacks to run when the enclosing ``clearing_up`` block, if any, exits.
_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("removals", default=None)


class Folder:
    """A directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the entry names, or an empty list if the directory does not exist."""
        if not self._file_system.exists(self._path):
            return []
        return [
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._path)
        ]

    def size(self) -> int:
        """Return the total size in bytes of all files at or below the path, which may be a glob pattern."""
        entries = self._file_system.globStatus(self._path) or []
        return sum(
            self._file_system.getContentSummary(entry.getPath()).getLength()
            for entry in entries
        )

    def mark(self, name: str) -> None:
        """Create an empty marker file, failing if it already exists."""
        self._file_system.create(self._path.suffix(f"/{name}"), False).close()

    def _create_as_temporary(self) -> None:
        self._file_system.mkdirs(self._path)
        if stack := _cleanup_stack.get():
            stack.callback(self._file_system.delete, self._path, True)
        else:
            self._file_system.deleteOnExit(self._path)


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cohortcast-"))
    return sc.getCheckpointDir()


def create_work_folder(spark: SparkSession, prefix: str) -> str:
    """Create a directory under the shared root, deleted when the application or ``clearing_up`` block exits."""
    path = f"{get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"
    Folder(spark, path)._create_as_temporary()
    return path


def materialize(
    rows: DataFrame, prefix: str, target_session: SparkSession | None = None
) -> DataFrame:
    """Write ``rows`` to shared storage so they are computed once and survive executor loss.

    The result is read back in ``target_session``, which defaults to the DataFrame's own session.
    """
    spark = target_session or rows.sparkSession
    path = f"{create_work_folder(spark, prefix)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Trigger garbage collection on the driver, since Spark only deletes unused shuffle files after a GC."""
    spark._jvm.System.gc()


@contextmanager
def clearing_up() -> Iterator[None]:
    """On exit, delete the working directories that this thread created inside the block."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
