"""Repair the demographic rates so that forecasts do not have to fall back on defaults."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.domain import COHORT, MIGRATION_RATES, RATE_KEY, RATE_VERSION
from cohortcast.functions.labels import first_matching_label
from cohortcast.operators.edits import (
    get_current_and_null_key_rows,
    get_range_partitioned_current_rows,
    has_complete_key,
)
from cohortcast.operators.rates import normalize_migration_keys
from cohortcast.operators.repair import KEPT, repair
from cohortcast.operators.reshape import (
    build_pivot_aggregates,
    stack_columns,
    union_all,
)
from cohortcast.operators.validation import rate_key_rules
from cohortcast.sources.inputs import Inputs
from cohortcast.sources.results import ResultStore
from cohortcast.sources.workspace import materialize

RATE_TABLES = ["migration_rates", "cohort_rates"]


def repair_rates(inputs: Inputs, store: ResultStore) -> DataFrame:
    """Repair every version of both rate tables and return all rates in long format with their ``status``.

    ``repaired_migration_rates`` and ``repaired_cohort_rates`` have the input schemas, with new row ids.
    ``rate_repairs`` logs every rate that was not kept as is. ``set_aside_rates`` quarantines current rows whose
    cohort or year is outside the model, and rows with an incomplete key.
    """
    migration = normalize_migration_keys(
        inputs.checked("migration_rates").withColumnRenamed("race", "race_ethn")
    )
    table_specs = list(
        zip(
            RATE_TABLES,
            (migration, inputs.checked("cohort_rates")),
            (MIGRATION_RATES, ["rate"]),
        )
    )
    is_migration = F.col("table_name") == "migration_rates"
    rates = union_all(
        repair(_get_valid_rates(*spec), ["table_name", *RATE_VERSION])
        for spec in table_specs
    )
    rates = materialize(
        rates.withColumn("row_id", F.monotonically_increasing_id()), "repaired-rates"
    )
    store.overwrite(
        {
            "repaired_migration_rates": _to_migration_table(rates.where(is_migration)),
            "repaired_cohort_rates": rates.where(~is_migration).sortWithinPartitions(
                "rate_version"
            ),
            "rate_repairs": rates.where(F.col("status") != KEPT),
            "set_aside_rates": union_all(
                _get_rejected_rates(*spec) for spec in table_specs
            ),
        },
        gathered=["repaired_cohort_rates"],
    )
    return rates


def with_repaired_rates(inputs: Inputs, store: ResultStore) -> Inputs:
    """Return the inputs with their rate tables replaced by the repaired ones in ``store``."""
    if not all(store.table(f"repaired_{table}").exists() for table in RATE_TABLES):
        raise ValueError(f"{store.folder} holds no repaired rates")
    return inputs.with_tables(
        {table: store.read(f"repaired_{table}") for table in RATE_TABLES}
    )


def _key_problem() -> Column:
    return first_matching_label(
        {"null_key": ~has_complete_key(RATE_KEY), **rate_key_rules()}
    )


def _get_valid_rates(table: str, edits: DataFrame, values: list[str]) -> DataFrame:
    """Return current rates with valid keys in long format. The repair and write reuse this step's single shuffle."""
    is_long_format = table == "cohort_rates"
    partition_columns = (
        ["rate_version", "rate_type"] if is_long_format else ["rate_version"]
    )
    rates = get_range_partitioned_current_rows(
        edits.where(_key_problem().isNull()),
        partition_columns,
        RATE_KEY,
        [*values, "loaded_at"],
    )
    if not is_long_format:
        rates = rates.drop("rate_type").select(
            "*", stack_columns("rate_type", "rate", {flow: flow for flow in values})
        )
    return rates.withColumn("table_name", F.lit(table))


def _get_rejected_rates(table: str, edits: DataFrame, values: list[str]) -> DataFrame:
    rejected = get_current_and_null_key_rows(
        edits.where(_key_problem().isNotNull()), RATE_KEY, [*values, "loaded_at"]
    )
    return rejected.withColumns({"table_name": F.lit(table), "problem": _key_problem()})


def _to_migration_table(rates: DataFrame) -> DataFrame:
    pivot_aggs = build_pivot_aggregates(
        "rate_type", {flow: flow for flow in MIGRATION_RATES}, "rate"
    )
    metadata_aggs = [F.max(name).alias(name) for name in ("row_id", "loaded_at")]
    pivoted = rates.groupBy("rate_version", "yr", *COHORT).agg(
        *pivot_aggs, *metadata_aggs
    )
    return pivoted.withColumnsRenamed(
        {"rate_version": "migration_rate_id", "race_ethn": "race"}
    )
