"""Selection of the scenarios and runs that a job processes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.domain import FIRST_YEAR, LAST_YEAR, PLACEHOLDER_ID
from cohortcast.functions.labels import first_matching_label
from cohortcast.operators.skew import fan_out
from cohortcast.sources.inputs import Inputs


def not_runnable_reason() -> Column:
    """Return the reason a scenario's year range is invalid, or null if it can be projected."""
    start, end = F.col("start_yr"), F.col("end_yr")
    return first_matching_label(
        {
            "missing_years": start.isNull() | end.isNull(),
            "reversed_years": start > end,
            "years_out_of_range": (start < FIRST_YEAR) | (end > LAST_YEAR),
        }
    )


def is_runnable() -> Column:
    return F.expr(
        f"{FIRST_YEAR} <= start_yr AND start_yr <= end_yr AND end_yr <= {LAST_YEAR}"
    )


def explode_scenario_years() -> Column:
    """Explode a runnable scenario's year range into one row per projected year."""
    return F.explode(F.sequence("start_yr", "end_yr"))


def filter_by_ids(df: DataFrame, id_col: str, ids: Sequence[int] | None) -> DataFrame:
    """Filter to ``ids``, or return all rows if it is None. Raise ``ValueError`` for unknown ids."""
    if ids is None:
        return df
    filtered_df = df.where(F.col(id_col).isin(list(ids)))
    unknown_ids = set(ids) - {
        row[id_col] for row in filtered_df.select(id_col).take(len(ids))
    }
    if unknown_ids:
        raise ValueError(f"unknown {id_col}: {sorted(unknown_ids)}")
    return filtered_df


def get_demographic_scenarios(
    inputs: Inputs, dem_ids: Sequence[int] | None = None, **overrides: int | None
) -> DataFrame:
    """Return demographic scenarios, applying any year or version ``overrides`` that are not None."""
    scenarios = filter_by_ids(inputs.raw("dem_scenarios"), "dem_id", dem_ids).drop(
        "desc_short"
    )
    dtypes = dict(scenarios.dtypes)
    override_cols = {
        name: F.lit(value).cast(dtypes[name])
        for name, value in overrides.items()
        if value is not None
    }
    return scenarios.withColumns(override_cols)


def get_runnable_scenarios(inputs: Inputs) -> DataFrame:
    return get_demographic_scenarios(inputs).where(is_runnable())


def get_legacy_scenarios(inputs: Inputs) -> DataFrame:
    """Return the runnable scenarios that reference a rate version for the legacy model."""
    return get_runnable_scenarios(inputs).where(F.col("legacy_rate_id").isNotNull())


def with_economic_scenario(
    scenarios: DataFrame, econ_id: int = PLACEHOLDER_ID
) -> DataFrame:
    """Add a constant ``econ_id`` to demographic scenarios. The default means no economic scenario."""
    return scenarios.withColumn("econ_id", F.lit(econ_id).cast("long"))


def limit_to_first_year(scenarios: DataFrame) -> DataFrame:
    return scenarios.withColumn("end_yr", F.col("start_yr"))


def get_scenario_cells(
    inputs: Inputs, scenarios: DataFrame, cell_subset: DataFrame | None = None
) -> DataFrame:
    """Return each scenario's base cells with its ``start_yr``, limited to ``cell_subset`` if given."""
    cells = inputs.base_cells() if cell_subset is None else cell_subset
    scenario_keys = scenarios.select("dem_id", "base_population_id", "start_yr")
    return fan_out(cells, scenario_keys, ["base_population_id"])


def with_link_status(inputs: Inputs, runs: DataFrame) -> DataFrame:
    """Add each run's base population version and a ``reason`` if either of its scenarios is missing."""
    dem_scenarios = inputs.raw("dem_scenarios").select(
        "dem_id", "base_population_id", F.lit(True).alias("dem")
    )
    econ_scenarios = inputs.raw("econ_scenarios").select(
        "econ_id", F.lit(True).alias("econ")
    )
    reason = first_matching_label(
        {
            "no_demographic_scenario": F.col("dem").isNull(),
            "no_economic_scenario": F.col("econ").isNull(),
        }
    )
    return (
        runs.select("run_id", "dem_id", "econ_id")
        .join(dem_scenarios, "dem_id", "left")
        .join(econ_scenarios, "econ_id", "left")
        .select(
            "run_id", "dem_id", "econ_id", "base_population_id", reason.alias("reason")
        )
    )


def get_linked_runs(inputs: Inputs, runs: DataFrame | None = None) -> DataFrame:
    """Return the runs whose demographic and economic scenarios both exist. Checks all registered runs by default."""
    runs = inputs.raw("model_runs") if runs is None else runs
    return (
        runs.select("run_id", "dem_id", "econ_id")
        .join(
            inputs.raw("dem_scenarios").select("dem_id", "base_population_id"), "dem_id"
        )
        .join(inputs.raw("econ_scenarios"), "econ_id", "left_semi")
    )


def latest_run_id(runs: DataFrame) -> int | None:
    """Collect the maximum run id to the driver so that filters on it can be pushed down to the scans."""
    return runs.agg(F.max("run_id")).first()[0]
