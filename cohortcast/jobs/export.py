"""Publish the cells and flows of earlier runs as result tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.arithmetic import or_zero
from cohortcast.operators.reshape import union_all
from cohortcast.session import run_concurrently
from cohortcast.sources.inputs import Inputs
from cohortcast.sources.results import ResultStore

# Maps each published table to the columns summed for its control total.
CONTROL_COLUMNS = {
    "population": ["persons"],
    "mig_out": ["mig_dout", "mig_fout"],
    "mig_in": ["mig_din", "mig_fin"],
    "dead_pop": ["deaths"],
    "new_born": ["new_born"],
}


def export_runs(
    inputs: Inputs,
    store: ResultStore,
    run_ids: Sequence[int] | None = None,
    years: Sequence[int] | None = None,
) -> None:
    """Publish the given runs and years (default: all), overwriting the existing rows of each run and year."""
    predicate = F.lit(True)
    for name, values in (("run_id", run_ids), ("yr", years)):
        if values is not None:
            predicate &= F.col(name).isin(list(values))
    key_columns = ["run_id", "yr"]
    inputs = inputs.with_tables(
        {
            table: inputs.raw(table).where(predicate)
            for table in ("run_population", "run_flows")
        }
    )

    def save_cells() -> None:
        store.table("population").replace(
            inputs.stored_cells(gathered=True), key_columns, gathered=True
        )

    def save_flows() -> None:
        store.replace_from(
            inputs.stored_flows(gathered=True),
            _build_flow_tables,
            key_columns,
            gathered=True,
        )

    run_concurrently(store.spark, [save_cells, save_flows])


def control_totals(store: ResultStore) -> DataFrame:
    """Read back the published tables and return ``row_count`` and ``total`` per table, run and year."""
    grouped = _read_published_amounts(store).groupBy("table_name", "run_id", "yr")
    return grouped.agg(F.count("*").alias("row_count"), F.sum("amount").alias("total"))


def latest_published_runs(store: ResultStore) -> list[int]:
    """Return the maximum run id of each published table, deduplicated and sorted."""
    latest_runs = (
        _read_published_amounts(store)
        .groupBy("table_name")
        .agg(F.max("run_id").alias("run_id"))
    )
    return sorted({row.run_id for row in latest_runs.take(len(CONTROL_COLUMNS))})


def _build_flow_tables(flows: DataFrame) -> dict[str, DataFrame]:
    return {
        "mig_out": flows,
        "mig_in": flows,
        # Runs store flows only for non-military household cells, and no count of surviving newborns.
        "dead_pop": flows.withColumns({"gq_type": F.lit("HHP"), "mildep": F.lit("N")}),
        "new_born": flows.where(F.col("age") == 0).withColumn(
            "new_born_survived", F.lit(None)
        ),
    }


def _read_published_amounts(store: ResultStore) -> DataFrame:
    return union_all(
        store.read(table).select(
            F.lit(table).alias("table_name"),
            "run_id",
            "yr",
            sum(map(or_zero, columns)).alias("amount"),
        )
        for table, columns in CONTROL_COLUMNS.items()
    )
