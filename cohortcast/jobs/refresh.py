"""Incrementally refresh a saved forecast when its inputs are corrected."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.domain import (
    BASE_REGION,
    COHORT,
    RATE_KEY,
    RATE_VERSION,
    SCENARIO_REGION,
    VERSION_YEAR,
)
from cohortcast.operators import projection
from cohortcast.operators.rates import (
    RANDOM_RATE_VERSION,
    VERSION_COLUMNS,
    current_rates,
    get_versions_by_year,
)
from cohortcast.operators.reshape import stack_columns
from cohortcast.operators.scenarios import get_runnable_scenarios
from cohortcast.operators.skew import fan_out, split_by_bloom_filter
from cohortcast.sources.inputs import Inputs
from cohortcast.sources.results import ResultStore
from cohortcast.sources.workspace import materialize

# Per table, the columns whose values are shared by all conflicting edits of a record.
CONFLICT_KEY_COLUMNS = {
    "base_population": [*BASE_REGION, *COHORT],
    "cohort_rates": RATE_KEY,
    "migration_rates": ["migration_rate_id", "yr", *COHORT],
}


def save_forecast(inputs: Inputs, store: ResultStore) -> None:
    """Save each runnable scenario's final-year cells to ``final_population``, plus a snapshot of the scenarios."""
    scenarios = get_runnable_scenarios(inputs)
    snapshot = store.table("forecast_scenarios")
    if snapshot.exists():
        snapshot.overwrite(scenarios.limit(0))
    store.table("final_population").overwrite(
        projection.final_cells(projection.project(inputs, scenarios))
    )
    snapshot.overwrite(scenarios)


def refresh_forecast(inputs: Inputs, store: ResultStore, since: datetime) -> DataFrame:
    """Update a forecast built from rows loaded before ``since`` and return the recomputed scenario regions.

    Scenarios added, changed or removed since the last save are detected by diffing against
    ``forecast_scenarios``. While a scenario is being recomputed, that snapshot holds only its id, so an
    interrupted refresh is retried on the next run regardless of how the scenario changes in between.
    """
    forecast = store.table("final_population")
    snapshot = store.table("forecast_scenarios")
    if not forecast.exists():
        raise ValueError(f"{store.folder} holds no forecast to refresh")
    scenarios = get_runnable_scenarios(inputs)
    previous = snapshot.read()
    current = scenarios.select(*previous.columns)
    changed_ids = materialize(
        current.subtract(previous)
        .union(previous.subtract(current))
        .select("dem_id")
        .distinct(),
        "changed",
    )
    regions = scope = materialize(
        affected_regions(inputs, since, changed_ids), "affected-regions"
    )
    if not changed_ids.isEmpty():
        snapshot.overwrite(
            previous.join(changed_ids, "dem_id", "left_anti").unionByName(
                changed_ids, allowMissingColumns=True
            )
        )
        scope = regions.union(
            forecast.read_matching(changed_ids).select(*SCENARIO_REGION)
        )
    affected_scenarios = scenarios.join(regions, "dem_id", "left_semi")
    projected = projection.project(
        _prune_inputs(affected_scenarios, regions, inputs), affected_scenarios, regions
    )
    forecast.replace(projection.final_cells(projected), by=SCENARIO_REGION, scope=scope)
    snapshot.overwrite(current)
    return regions


def affected_regions(
    inputs: Inputs, since: datetime, changed_ids: DataFrame | None = None
) -> DataFrame:
    """Return the scenarios and regions that depend on a current row loaded at or after ``since``.

    A base cell affects one region; a rate or a random draw for births affects all regions of the scenarios
    that use it for that year. A newly loaded row that is already superseded has no effect. All regions of
    the scenarios in ``changed_ids`` are also affected.
    """
    is_new = F.col("loaded_at") >= since
    scenarios = get_runnable_scenarios(inputs)
    versions = VERSION_COLUMNS | RANDOM_RATE_VERSION
    updated_keys = {
        table: inputs.edits(table).where(is_new).select(*columns)
        for table, columns in CONFLICT_KEY_COLUMNS.items()
    }
    filtered_inputs = _prefilter_by_keys(inputs, updated_keys)
    new_rates = (
        current_rates(filtered_inputs, list(versions))
        .where(is_new)
        .select(*VERSION_YEAR)
        .distinct()
    )
    full_refresh_ids = (
        get_versions_by_year(scenarios, versions)
        .join(new_rates, VERSION_YEAR)
        .select("dem_id")
    )
    full_refresh_ids = (
        full_refresh_ids if changed_ids is None else full_refresh_ids.union(changed_ids)
    ).distinct()
    update_flags = (
        filtered_inputs.base_cells()
        .groupBy(*BASE_REGION)
        .agg(F.bool_or(is_new).alias("new_cells"))
    )
    regions = (
        inputs.base_cells()
        .select(*BASE_REGION)
        .distinct()
        .join(update_flags, BASE_REGION, "left")
    )
    return (
        fan_out(
            regions,
            scenarios.select("dem_id", "base_population_id"),
            ["base_population_id"],
        )
        .join(full_refresh_ids.withColumn("new_rates", F.lit(True)), "dem_id", "left")
        .where("new_cells OR new_rates")
        .select(*SCENARIO_REGION)
    )


def _prune_inputs(scenarios: DataFrame, regions: DataFrame, inputs: Inputs) -> Inputs:
    """Drop most input rows that are not needed to project these ``regions`` of ``scenarios``."""
    required_keys = {
        "base_population": regions.join(scenarios, "dem_id").select(*BASE_REGION),
        "cohort_rates": scenarios.select(stack_columns(*RATE_VERSION, VERSION_COLUMNS)),
        "migration_rates": scenarios.select("migration_rate_id"),
    }
    return _prefilter_by_keys(inputs, required_keys)


def _prefilter_by_keys(
    inputs: Inputs, keys_by_table: Mapping[str, DataFrame]
) -> Inputs:
    """Bloom-filter each table to all edits of the given keys. A false-positive key also retains all its edits."""
    return inputs.with_tables(
        {
            table: split_by_bloom_filter(inputs.edits(table), keys)[0]
            for table, keys in keys_by_table.items()
        }
    )
