"""JDBC reader for input tables stored in a relational database."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortcast.sources.schemas import INPUT_SCHEMAS

IDS_PER_TASK = 1_000_000
MAX_CONNECTIONS = 64


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    max_connections: int = MAX_CONNECTIONS,
) -> DataFrame:
    """Read an input table over JDBC with its declared schema, range-partitioned on its first column.

    The first and last partitions are unbounded, so no rows are missed. Filters and column pruning
    are pushed down to the database.
    """
    schema, properties = StructType.fromDDL(INPUT_SCHEMAS[table]), dict(
        properties or {}
    )
    id_column = schema.names[0]
    bounds_query = f"(SELECT min({id_column}) AS first_id, max({id_column}) AS last_id FROM {table}) bounds"
    min_id, max_id = (
        int(bound or 0)
        for bound in spark.read.jdbc(url, bounds_query, properties=properties).first()
    )
    num_partitions = min(
        math.ceil((max_id - min_id + 1) / IDS_PER_TASK), max_connections
    )
    return spark.read.jdbc(
        url, table, id_column, min_id, max_id, num_partitions, properties=properties
    ).to(schema)
