"""Expose saved forecast runs as inputs to reports, comparisons and audits."""

from pyspark.sql import functions as F

from cohortcast.domain import COHORT, MIGRATION_FLOWS, RUN_REGION_YEAR
from cohortcast.functions.components import is_mobile
from cohortcast.operators.reshape import union_all
from cohortcast.sources.inputs import Inputs
from cohortcast.sources.results import ResultStore


def with_saved_runs(inputs: Inputs, store: ResultStore) -> Inputs:
    """Return ``inputs`` with the run log, population and flow tables overridden by those in ``store``.

    Saved runs have one row per key and no edit history, so there is nothing for a stream to replay.
    Legacy model runs include population cells only.
    """
    flow_dfs = [
        *map(store.read, ["mig_out", "mig_in", "new_born"]),
        store.read("dead_pop").where(is_mobile()),
    ]
    sums = [
        F.sum(name).alias(name) for name in (*MIGRATION_FLOWS, "deaths", "new_born")
    ]
    edit_metadata = {
        "row_id": F.lit(0).cast("long"),
        "loaded_at": F.lit(None).cast("timestamp"),
    }
    return inputs.with_tables(
        {
            "model_runs": store.read("runs").drop("request"),
            "run_population": store.read("population").withColumns(edit_metadata),
            "run_flows": union_all(flow_dfs)
            .groupBy(*RUN_REGION_YEAR, *COHORT)
            .agg(*sums)
            .withColumns(edit_metadata),
        }
    )
