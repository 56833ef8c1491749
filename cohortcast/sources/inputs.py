"""Access to the input tables, either raw or deduplicated to the latest row per key."""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import cache
from typing import Self

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortcast.domain import (
    BASE_REGION,
    CELL,
    COHORT,
    MIGRATION_FLOWS,
    MIGRATION_RATES,
    RATE_KEY,
    RUN_REGION,
    RUN_REGION_YEAR,
)
from cohortcast.operators.edits import (
    current_rows,
    get_range_partitioned_current_rows,
    repartition_unless_skewed,
)
from cohortcast.session import apply_defaults, tune_parallelism
from cohortcast.sources import database
from cohortcast.sources.schemas import INPUT_SCHEMAS, validate_schema
from cohortcast.sources.workspace import Folder

# The scenario id column, if any, that keys each external publisher's figures.
PUBLISHER_SCENARIO_KEYS = {
    "state": [],
    "peer_dem": ["dem_id"],
    "peer_econ": ["econ_id"],
}


class Inputs:
    """The input tables of a forecast.

    ``raw`` returns a table as ingested. The other accessors return the latest row per key,
    with the race column standardized to ``race_ethn``. All are lazy: key filters and column pruning
    are pushed down to the scan. Repartitioning by group does trigger a row count first.
    """

    def __init__(
        self,
        spark: SparkSession,
        read_table: Callable[[str], DataFrame],
        get_stored_schema: Callable[[str], StructType] | None = None,
    ):
        """``read_table`` returns a table by name; ``Inputs(spark, spark.table)`` reads from the catalog."""
        apply_defaults(spark)
        self.spark = spark
        self._read = cache(read_table)
        self._stored_schema = get_stored_schema or (
            lambda table: self.raw(table).schema
        )

    @classmethod
    def open(cls, spark: SparkSession, source: str | Self) -> Self:
        """Return ``source`` if it is already an ``Inputs``; otherwise open it as a directory."""
        return source if isinstance(source, cls) else cls.from_folder(spark, source)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Self:
        """Read each table from ``<folder>/<table>.parquet`` (a file or directory) with its declared schema."""

        def read_table(table: str) -> DataFrame:
            path = f"{folder}/{table}.parquet"
            tune_parallelism(spark, Folder(spark, path).size())
            return spark.read.schema(INPUT_SCHEMAS[table]).parquet(path)

        return cls(
            spark,
            read_table,
            lambda table: spark.read.parquet(f"{folder}/{table}.parquet").schema,
        )

    @classmethod
    def from_database(
        cls, spark: SparkSession, url: str, properties: Mapping[str, str] | None = None
    ) -> Self:
        """Read the input tables by name over JDBC, with connection ``properties`` such as the user."""
        return cls(
            spark, lambda table: database.read_table(spark, url, table, properties)
        )

    def with_tables(self, overrides: Mapping[str, DataFrame]) -> Self:
        """Return a copy with some tables overridden, for example by a cleaned base population."""
        return type(self)(
            self.spark,
            lambda table: overrides[table] if table in overrides else self.raw(table),
        )

    def loaded_before(self, cutoff: datetime) -> Self:
        """Return a point-in-time view of rows loaded before ``cutoff``. Tables without ``loaded_at`` are unfiltered."""

        def read_table(table: str) -> DataFrame:
            df = self.raw(table)
            return (
                df.where(F.col("loaded_at") < cutoff)
                if "loaded_at" in df.columns
                else df
            )

        return type(self)(self.spark, read_table, self._stored_schema)

    def raw(self, table: str) -> DataFrame:
        return self._read(table)

    def raw_if_present(self, table: str) -> DataFrame | None:
        try:
            return self.raw(table)
        except AnalysisException as error:
            if error.getCondition() in ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND"):
                return None
            raise

    def checked(self, table: str) -> DataFrame:
        """Return a raw table after validating its stored schema against the declared one."""
        validate_schema(table, self._stored_schema(table))
        return self.raw(table)

    def edits(self, table: str) -> DataFrame:
        """Return a feed table's full edit history, with the race column renamed to ``race_ethn``."""
        return self.raw(table).withColumnsRenamed(
            {"r": "race_ethn", "race": "race_ethn"}
        )

    def base_cells(self, together: Sequence[str] = ()) -> DataFrame:
        """Return base population counts by version, region and cell. Null mildep becomes N before deduplication.

        ``together`` lists the key columns to repartition by, matching the downstream grouping.
        """
        edits = self.edits("base_population").fillna({"mildep": "N"})
        edits = repartition_unless_skewed(edits, together) if together else edits
        return current_rows(
            edits,
            [*BASE_REGION, *CELL],
            ["persons", "households", "not_mil", "loaded_at"],
        )

    def migration_rates(self) -> DataFrame:
        key = ["migration_rate_id", "yr", *COHORT]
        return current_rows(self.edits("migration_rates"), key, MIGRATION_RATES)

    def cohort_rates(self, *rate_types: str, together: Sequence[str] = ()) -> DataFrame:
        """Return rates of the given types (all by default), optionally repartitioned by the ``together`` columns."""
        edits = self.raw("cohort_rates")
        if rate_types:
            edits = edits.where(F.col("rate_type").isin(*rate_types))
        edits = repartition_unless_skewed(edits, together) if together else edits
        return current_rows(edits, RATE_KEY, ["rate"])

    def draws(self) -> DataFrame:
        """Return the stored uniform random draws used to split each cohort's births by sex."""
        return current_rows(
            self.edits("random_numbers"), ["yr", *COHORT], ["random_number"]
        )

    def income_shares(self) -> DataFrame:
        key = ["income_id", "yr", "age_cat", "income_type"]
        return current_rows(self.raw("income_shares"), key, ["income", "income_share"])

    def stored_cells(self, gathered: bool = False) -> DataFrame:
        """Return the population of previous runs. If ``gathered``, partition it by year and run for writing."""
        return self._stored("run_population", CELL, ["persons", "households"], gathered)

    def stored_flows(self, gathered: bool = False) -> DataFrame:
        """Return the migration, deaths and births that previous runs stored for their mobile cells."""
        count_columns = [*MIGRATION_FLOWS, "deaths", "new_born"]
        return self._stored("run_flows", COHORT, count_columns, gathered)

    def outside_figures(self, publisher: str) -> DataFrame:
        """Return an external publisher's ``amount`` by region, year, measure and scenario id, if it uses one."""
        edits = self.raw("outside_forecasts").where(F.col("publisher") == publisher)
        key = [*PUBLISHER_SCENARIO_KEYS[publisher], "region_id", "yr", "measure_name"]
        return current_rows(edits, key, ["amount"])

    def observed_counts(self) -> DataFrame:
        """Return the observed population and components of change by region and year."""
        count_columns = ["population", "births", "deaths", "net_migration"]
        return current_rows(
            self.raw("observed_population"), ["region_id", "yr"], count_columns
        )

    def state_figure(self, measure: str, output_column: str) -> DataFrame:
        """Return one state-published measure by region and year, as ``output_column``."""
        figures = self.outside_figures("state").where(F.col("measure_name") == measure)
        return figures.select("region_id", "yr", F.col("amount").alias(output_column))

    def _stored(
        self, table: str, dimensions: list[str], values: list[str], gathered: bool
    ) -> DataFrame:
        edits = self.raw(table)
        key = [*RUN_REGION_YEAR, *dimensions]
        if gathered:
            latest_df = get_range_partitioned_current_rows(
                edits, ["yr", *RUN_REGION], key, values
            )
            return latest_df.sortWithinPartitions("run_id")
        return current_rows(repartition_unless_skewed(edits, RUN_REGION), key, values)


# The data source of a built-in query: an ``Inputs`` instance or the path to a directory of input tables.
Source = Inputs | str
