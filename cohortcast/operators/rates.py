"""Resolve each demographic scenario's version ids to its rates."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.domain import (
    COHORT,
    MIGRATION_RATES,
    RATE_KEY,
    RATE_VERSION,
    VERSION_YEAR,
)
from cohortcast.operators.edits import current_rows, has_complete_key, latest
from cohortcast.operators.reshape import (
    build_pivot_aggregates,
    stack_columns,
    union_all,
)
from cohortcast.operators.scenarios import (
    explode_scenario_years,
    limit_to_first_year,
    get_scenario_cells,
)
from cohortcast.operators.skew import fan_out
from cohortcast.sources.inputs import Inputs

# The four-column migration table and the random draws are treated as extra rate types. The draws use version 0.
MIGRATION = "MIGRATION"
RANDOM_RATE_TYPE = "RANDOM"
RANDOM_RATE_VERSION = {RANDOM_RATE_TYPE: "0L"}

# The column that each long-form rate type maps to in a wide rate table.
LONG_MIGRATION_COLUMNS = {name.upper(): name for name in MIGRATION_RATES}
RATE_COLUMNS = {
    **LONG_MIGRATION_COLUMNS,
    "BIRTH": "birth_rate",
    "DEATH": "death_rate",
    "HOUSEHOLDER": "householder_rate",
    "INS": "ins_ratio",
    "OTH": "oth_ratio",
    RANDOM_RATE_TYPE: "random_number",
}

# The scenario column that holds each rate type's version id, in the current and legacy models.
VERSION_COLUMNS = {
    MIGRATION: "migration_rate_id",
    "BIRTH": "birth_rate_id",
    "DEATH": "death_rate_id",
    "HOUSEHOLDER": "householder_rate_id",
}
LEGACY_VERSION_COLUMNS = dict.fromkeys(
    [*LONG_MIGRATION_COLUMNS, "BIRTH", "DEATH", "INS", "OTH"], "legacy_rate_id"
)

# Number of years packed into an array by one aggregation. The per-row cost grows with this value.
YEARS_PER_DECADE = 10


def only(versions: Mapping[str, str], *rate_types: str) -> dict[str, str]:
    """Return the subset of a model's version columns for the given rate types."""
    return {rate_type: versions[rate_type] for rate_type in rate_types}


def normalize_migration_keys(migration: DataFrame) -> DataFrame:
    """Give the migration table the same key columns as the other rates."""
    renamed = migration.withColumnRenamed("migration_rate_id", "rate_version")
    return renamed.withColumn("rate_type", F.lit(MIGRATION))


def rate_edits(
    inputs: Inputs, rate_types: Sequence[str]
) -> list[tuple[DataFrame, list[str]]]:
    """Return an (edits, value column names) pair for each source table of the given rate types.

    Edits with a null key column are dropped. Birth rates and random draws are kept for female cohorts only.
    """
    long_types = [
        rate_type
        for rate_type in rate_types
        if rate_type not in (MIGRATION, RANDOM_RATE_TYPE)
    ]
    tables = (
        [
            (
                inputs.raw("cohort_rates").where(F.col("rate_type").isin(long_types)),
                ["rate"],
            )
        ]
        if long_types
        else []
    )
    if MIGRATION in rate_types:
        tables.append(
            (normalize_migration_keys(inputs.edits("migration_rates")), MIGRATION_RATES)
        )
    if RANDOM_RATE_TYPE in rate_types:
        rate_exprs = [
            f"'{RANDOM_RATE_TYPE}' AS rate_type",
            f"{RANDOM_RATE_VERSION[RANDOM_RATE_TYPE]} AS rate_version",
            "random_number AS rate",
        ]
        tables.append(
            (inputs.edits("random_numbers").selectExpr("*", *rate_exprs), ["rate"])
        )
    is_valid = has_complete_key(RATE_KEY) & F.expr(
        f"sex = 'F' OR rate_type NOT IN ('BIRTH', '{RANDOM_RATE_TYPE}')"
    )
    return [(edits.where(is_valid), values) for edits, values in tables]


def current_rates(inputs: Inputs, rate_types: Sequence[str]) -> DataFrame:
    """Deduplicate each ``rate_edits`` table to its current rows and union the results."""
    tables = rate_edits(inputs, rate_types)
    return union_all(
        current_rows(edits, RATE_KEY, [*values, "loaded_at"])
        for edits, values in tables
    )


def get_versions_by_year(
    scenarios: DataFrame,
    versions: Mapping[str, str],
    keep_columns: Sequence[str] = ("dem_id",),
) -> DataFrame:
    """Return one row per runnable scenario, projected year and rate type, with the version it uses."""
    scenario_years = scenarios.withColumn("yr", explode_scenario_years())
    return scenario_years.select(
        *keep_columns, "yr", stack_columns(*RATE_VERSION, versions)
    )


def get_scenario_rates(
    inputs: Inputs, scenarios: DataFrame, versions: Mapping[str, str]
) -> DataFrame:
    """Return one wide row per scenario, projected year and cohort that has any of the rate types.

    No defaults are filled in. Requesting birth rates also adds ``fertile``, which distinguishes a cohort
    with a null birth rate from one with no birth rate record.
    """
    scenario_versions = get_versions_by_year(scenarios, versions)
    rates = fan_out(
        current_rates(inputs, list(versions)), scenario_versions, VERSION_YEAR
    )
    columns = [
        F.expr(f"max(if(rate_type = '{rate_type}', {value}, NULL)) AS {name}")
        for name, (rate_type, value) in _get_column_sources(versions).items()
    ]
    if "BIRTH" in versions:
        columns.append(F.bool_or(F.col("rate_type") == "BIRTH").alias("fertile"))
    # Exclude the year from the partition key so the join to a scenario's cohorts can reuse the partitioning.
    return (
        rates.repartition("dem_id", *COHORT)
        .groupBy("dem_id", "yr", *COHORT)
        .agg(*columns)
    )


def with_random_draws(cohorts: DataFrame, inputs: Inputs) -> DataFrame:
    """Add the stored ``random_number`` for each row's year and cohort, which all scenarios share."""
    return cohorts.join(inputs.draws(), ["yr", *COHORT], "left")


def build_scenario_schedules(
    inputs: Inputs,
    scenarios: DataFrame,
    versions: Mapping[str, str],
    years: range,
    keep_columns: Sequence[str] = (),
) -> DataFrame:
    """Build one row per scenario and cohort, whose ``schedule`` is an array of its yearly rates from start_yr.

    ``years`` must cover all scenario years. The scenario columns in ``keep_columns`` are passed through. The result
    is partitioned by scenario, race and those columns. Only female cohorts have birth rates and random draws.
    """
    versions = {**versions, **RANDOM_RATE_VERSION}
    scenario_versions = scenarios.select(
        "dem_id",
        *keep_columns,
        "start_yr",
        "end_yr",
        stack_columns(*RATE_VERSION, versions),
    )
    decade_rates = union_all(
        _pack_current_rates_by_decade(edits, values, years)
        for edits, values in rate_edits(inputs, list(versions))
    )
    values = decade_rates.drop(*RATE_VERSION, *COHORT, "decade").columns
    slices_sql = ", ".join(
        f"{_slice_scenario_years_sql(value, 'decade')} AS {value}" for value in values
    )

    def concat_decades(rate_type: str, value: str) -> Column:
        null_array = f"array_repeat(double(NULL), {YEARS_PER_DECADE})"
        decades = (
            f"coalesce(parts['{rate_type}{yr}'].{value}, {_slice_scenario_years_sql(null_array, yr)})"
            for yr in years[::YEARS_PER_DECADE]
        )
        return F.concat(*map(F.expr, decades))

    columns = [
        concat_decades(*source).alias(name)
        for name, source in _get_column_sources(versions).items()
    ]
    return (
        fan_out(
            decade_rates, scenario_versions, RATE_VERSION, together=["race_ethn", "sex"]
        )
        .where(f"decade <= end_yr AND start_yr < decade + {YEARS_PER_DECADE}")
        .withColumn("part", F.expr(f"(rate_type || decade, struct({slices_sql}))"))
        .repartition("dem_id", "race_ethn", *keep_columns)
        .groupBy("dem_id", *keep_columns, *COHORT, "start_yr", "end_yr")
        .agg(F.expr("map_from_entries(collect_list(part)) AS parts"))
        .select(
            "dem_id", *keep_columns, *COHORT, F.arrays_zip(*columns).alias("schedule")
        )
    )


def _pack_current_rates_by_decade(
    edits: DataFrame, values: Sequence[str], years: range
) -> DataFrame:
    """Return the current ``values`` per version and cohort, as ten-year arrays starting at ``decade``.

    A single aggregation both deduplicates and packs the rows, so only a tenth as many are shuffled.
    Multiple values are aggregated as one struct: the sort this forces is cheaper than ten aggregates per value.
    """
    offset_sql = f"(yr - {years[0]}) % {YEARS_PER_DECADE}"
    value_sql = values[0] if len(values) == 1 else f"struct({', '.join(values)})"
    by_year = F.array(
        *[
            latest(value_sql, "edit", among=f"{offset_sql} = {n}")
            for n in range(YEARS_PER_DECADE)
        ]
    )
    value_arrays = [
        (by_year if len(values) == 1 else by_year[value]).alias(value)
        for value in values
    ]
    edits_in_range = edits.where(F.col("yr").between(years[0], years[-1]))
    return edits_in_range.groupBy(
        *RATE_VERSION, *COHORT, F.expr(f"yr - {offset_sql} AS decade")
    ).agg(*value_arrays)


def _slice_scenario_years_sql(array_sql: str, first_yr: str | int) -> str:
    """Return SQL that slices a yearly array starting at ``first_yr`` to the range start_yr to end_yr."""
    slice_start_yr = f"greatest(start_yr, {first_yr})"
    return f"slice({array_sql}, {slice_start_yr} - {first_yr} + 1, greatest(end_yr - {slice_start_yr} + 1, 0))"


def _get_column_sources(rate_types: Collection[str]) -> dict[str, tuple[str, str]]:
    """Map each column of a wide rate table to its source rate type and value column."""
    migration = {
        name: (MIGRATION, name) for name in MIGRATION_RATES if MIGRATION in rate_types
    }
    return migration | {
        name: (rate_type, "rate")
        for rate_type, name in RATE_COLUMNS.items()
        if rate_type in rate_types
    }


def with_rates(cells: DataFrame, rates: DataFrame) -> DataFrame:
    """Left join each cell to its scenario's rates; they are null where the cohort has none."""
    return cells.join(rates, ["dem_id", *COHORT], "left")


def get_first_year_rates(
    inputs: Inputs, scenarios: DataFrame, versions: Mapping[str, str]
) -> DataFrame:
    return get_scenario_rates(inputs, limit_to_first_year(scenarios), versions).drop(
        "yr"
    )


def get_first_year_cells(
    inputs: Inputs,
    scenarios: DataFrame,
    versions: Mapping[str, str],
    cell_subset: DataFrame | None = None,
) -> DataFrame:
    """Join each scenario's base cells, optionally limited to ``cell_subset``, to its first-year rates."""
    return with_rates(
        get_scenario_cells(inputs, scenarios, cell_subset),
        get_first_year_rates(inputs, scenarios, versions),
    )


def pivot_migration(long_rates: DataFrame) -> DataFrame:
    """Pivot long-form migration rates into four columns, averaging all entries for each rate."""
    return (
        long_rates.where(
            F.col("rate_type").isin(*LONG_MIGRATION_COLUMNS)
            & has_complete_key(["yr", *COHORT, "rate"])
        )
        .groupBy("rate_version", "yr", *COHORT)
        .agg(
            *build_pivot_aggregates(
                "rate_type", LONG_MIGRATION_COLUMNS, "rate", "avg({})"
            )
        )
    )
