"""Batch job for the legacy projection model."""

import tomllib
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from pathlib import Path
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.domain import CELL, COHORT, RUN_REGION_YEAR, SCENARIO_REGION
from cohortcast.jobs.intake import (
    report_overflows,
    request_name,
    stamp_runs,
    start_runs,
)
from cohortcast.operators import legacy
from cohortcast.operators.rates import (
    LEGACY_VERSION_COLUMNS,
    LONG_MIGRATION_COLUMNS,
    only,
    get_scenario_rates,
)
from cohortcast.operators.reshape import union_all
from cohortcast.operators.scenarios import (
    get_demographic_scenarios,
    get_scenario_cells,
    with_economic_scenario,
)
from cohortcast.sources.inputs import Inputs
from cohortcast.sources.results import ResultStore


@dataclass(frozen=True)
class LegacyConfig:
    """Settings for a legacy projection. Unset fields default to each scenario's own values.

    Set ``household_code`` if the base population uses a household gq_type other than HHP, such as HP.
    """

    dem_ids: Sequence[int] | None = None
    start_yr: int | None = None
    end_yr: int | None = None
    base_population_id: int | None = None
    legacy_rate_id: int | None = None
    household_code: str | None = None

    @classmethod
    def from_file(cls, path: str) -> Self:
        """Load the config from a TOML file whose keys match the field names."""
        return cls(**tomllib.loads(Path(path).read_text(encoding="utf-8")))


def run_legacy(
    inputs: Inputs,
    store: ResultStore,
    config: LegacyConfig | None = None,
    request: str | None = None,
) -> DataFrame:
    """Project the scenarios that have a legacy rate version and return their runs."""
    overrides = asdict(config or LegacyConfig())
    dem_ids = overrides.pop("dem_ids")
    household_code = overrides.pop("household_code")
    scenarios = with_economic_scenario(
        get_demographic_scenarios(inputs, dem_ids, **overrides)
    ).where("legacy_rate_id IS NOT NULL")
    inputs = inputs.with_tables(
        {
            "base_population": _swap_household_code(
                inputs.raw("base_population"), household_code
            )
        }
    )
    request = request or request_name(
        "legacy", **overrides, household_code=household_code
    )
    runs, cells = start_runs(inputs, store, scenarios, request, _project_cells)

    def build_tables(run_cells: DataFrame) -> dict[str, DataFrame]:
        return {
            name: _swap_household_code(df, household_code)
            for name, df in _build_result_tables(run_cells).items()
        }

    saved_tables = store.replace_from(
        stamp_runs(cells, runs), build_tables, by=["run_id"], scope=runs
    )
    report_overflows(store, saved_tables["summary"], runs)
    return runs.select("run_id", "dem_id")


def _swap_household_code(df: DataFrame, code: str | None) -> DataFrame:
    """Swap ``code`` and HHP in gq_type. Applied to the inputs, then to the results to restore the original codes."""
    return (
        df.replace({code: "HHP", "HHP": code}, subset="gq_type")
        if code and "gq_type" in df.columns
        else df
    )


def _project_cells(inputs: Inputs, scenarios: DataFrame) -> DataFrame:
    """Return the base-year cells (null end_yr) and all projected cells, joined to the following year's rates."""
    base_cells = get_scenario_cells(inputs, scenarios).withColumn(
        "yr", F.col("start_yr") - 1
    )
    base_cells = base_cells.select(
        *SCENARIO_REGION, "yr", *CELL, "persons", "households"
    ).fillna({"households": 0})
    rates = get_scenario_rates(
        inputs,
        scenarios,
        only(LEGACY_VERSION_COLUMNS, *LONG_MIGRATION_COLUMNS, "DEATH"),
    )
    cells = union_all([legacy.project(inputs, scenarios), base_cells])
    return cells.join(
        rates.withColumn("yr", F.col("yr") - 1), ["dem_id", "yr", *COHORT], "left"
    )


def _build_result_tables(cells: DataFrame) -> dict[str, DataFrame]:
    """Build each result table. A year's migration and deaths are derived from its starting population."""
    existing_cells = cells.where("gq_type IS NOT NULL")
    starting_cells = existing_cells.where("NOT yr <=> end_yr").withColumn(
        "yr", F.col("yr") + 1
    )
    flows = legacy.survive(legacy.migrate(starting_cells))
    return {
        "population": existing_cells,
        "net_migration": legacy.filter_migrating_cells(flows),
        "non_migrating": flows.where(legacy.is_nonzero_or_null("non_mig_pop")),
        "deaths": flows.where(legacy.is_nonzero_or_null("deaths")),
        "survived": flows.where(legacy.is_nonzero_or_null("non_mig_pop")),
        "summary": legacy.summarize_population(
            cells.where("end_yr IS NOT NULL"), RUN_REGION_YEAR
        ),
    }
