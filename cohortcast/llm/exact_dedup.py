"""Exact deduplication against a persistent index of all texts ingested into a corpus.

Texts are compared after collapsing each run of ASCII whitespace to one space. Null is treated as an empty string.
"""

import hashlib
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.llm.documents import MAX_DOC_ID, sanitize_text
from cohortcast.session import get_shuffle_partitions
from cohortcast.sources.workspace import Folder, materialize

# Matches any whitespace run except a single space, which is already normalized.
IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
BUCKET_MARKER_PREFIX = "_buckets-"


class DigestIndex:
    """Persistent mapping from the SHA-256 digest of each ingested text to its canonical document id.

    Stored as a Parquet table at ``path``, bucketed and sorted by digest, so joins shuffle only the incoming data
    and never the index. ``buckets`` applies only when the index is created and defaults to the number of shuffle
    partitions. Later sessions can reopen the same path. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self._spark = spark
        self._table = f"digest_index_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
        folder = Folder(spark, path)
        markers = [
            name.removeprefix(BUCKET_MARKER_PREFIX)
            for name in folder.names()
            if name.startswith(BUCKET_MARKER_PREFIX)
        ]
        self.buckets = (
            int(markers[0]) if markers else buckets or get_shuffle_partitions(spark)
        )
        if not markers:
            folder.mark(f"{BUCKET_MARKER_PREFIX}{self.buckets}")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION {{path}}",
            path=path,
        )
        spark.catalog.refreshTable(self._table)

    def entries(self) -> DataFrame:
        return self._spark.table(self._table)

    def unseen(self, groups: DataFrame) -> DataFrame:
        """Return rows whose ``digest`` is not in the index, using a sort-merge anti-join."""
        return self._merge_join(groups, "left_anti")

    def look_up(self, groups: DataFrame) -> DataFrame:
        """Return rows whose ``digest`` is in the index, with the corresponding ``keep_id``."""
        return self._merge_join(groups, "inner")

    def append(self, groups: DataFrame) -> None:
        """Idempotently insert new digests. ``groups`` must contain one (``digest``, ``keep_id``) row per digest."""
        # Materialize first, or Spark pushes the join below the aggregation and shuffles every duplicate.
        self.unseen(
            materialize(groups.select("digest", "keep_id"), "delivery")
        ).write.insertInto(self._table)

    def _merge_join(self, groups: DataFrame, how: str) -> DataFrame:
        return groups.repartition(self.buckets, "digest").join(
            self.entries().hint("merge"), "digest", how
        )


def deduplicate(docs: DataFrame, index: DigestIndex, commits: int = 1) -> DataFrame:
    """Add new texts from ``docs`` to the index and return a deduplication result for every row.

    The output columns are ``doc_id``, ``keep_id``, ``group_size`` (rows in ``docs`` with the same text), ``kept``
    and ``text_sha256``. Texts already in the index keep their canonical document; otherwise the smallest id is
    kept. Large inputs can be appended in several ``commits`` by ascending id without changing the result. The
    operation is idempotent: rerunning after success or a failure at any point gives the same results.

    Duplicate rows are all counted and get the same result. A row with a null id is kept only if no row with a
    non-null id has the same text. Empty input yields empty output and leaves the index unchanged.
    """
    digest = F.unhex(
        F.sha2(
            F.regexp_replace(sanitize_text(), IRREGULAR_WHITESPACE_PATTERN, " "), 256
        )
    )
    digests = materialize(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"), digest.alias("digest")
        ),
        "digests",
    )
    for batch in _split_by_id_range(digests, commits):
        index.append(batch.groupBy("digest").agg(F.min("doc_id").alias("keep_id")))
    # Materializing the groups makes them a plain scan in the join, so Spark can split skewed digest partitions.
    groups = materialize(
        index.look_up(digests.groupBy("digest").agg(F.count("*").alias("group_size"))),
        "groups",
    )
    return digests.join(groups, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def _split_by_id_range(digests: DataFrame, num_ranges: int) -> list[DataFrame]:
    """Split all rows into at most ``num_ranges`` id ranges with roughly equal row counts."""
    if num_ranges == 1:
        return [digests]
    doc_id = F.coalesce("doc_id", F.lit(MAX_DOC_ID))
    bounds = digests.agg(
        F.percentile_approx(doc_id, [i / num_ranges for i in range(1, num_ranges)])
    ).first()[0]
    cumulative_filters = [
        F.lit(False),
        *(doc_id <= bound for bound in sorted(set(bounds or []))),
        F.lit(True),
    ]
    return [
        digests.where(current & ~previous)
        for previous, current in pairwise(cumulative_filters)
    ]
