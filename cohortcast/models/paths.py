"""Prediction intervals from Monte Carlo simulation of fertility, mortality and migration.

Each path multiplies a scenario's rates by random factors that vary by year. All regions and races
in a scenario share the same paths, so their populations can be summed per path. Spark builds and
distributes the same cohort arrays (``rungs``) as for the deterministic projection. Each task projects
all paths of an array at once as a matrix, which avoids replicating every cell for every path in Spark.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.domain import (
    MALE_BIRTH_SHARE,
    DERIVED_GQ_TYPES,
    MIGRATION_RATES,
    SCENARIO_REGION,
    TOP_AGE,
)
from cohortcast.functions.arithmetic import to_count_or_null
from cohortcast.functions.arrays import add_arrays, array_sum

QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
RATE_DEFAULTS = {
    **dict.fromkeys([*MIGRATION_RATES, "random_number"], 0.0),
    "birth_rate": np.nan,
    "death_rate": 1.0,
}


@dataclass(frozen=True)
class Uncertainty:
    """Simulation parameters, including the standard deviations of the yearly shocks to the log rates.

    Fertility and mortality follow random walks. In- and out-migration follow independent AR(1)
    processes with coefficient ``migration_persistence``.
    """

    paths: int = 200
    fertility: float = 0.03
    mortality: float = 0.02
    migration: float = 0.10
    migration_persistence: float = 0.7
    seed: int = 0


def prediction_intervals(
    cohort_arrays: DataFrame, uncertainty: Uncertainty
) -> DataFrame:
    """Return the ``baseline`` population and the simulated mean and quantiles per scenario, region and year."""
    key = [*SCENARIO_REGION, "yr"]
    by_race = cohort_arrays.mapInArrow(
        partial(_project_batches, uncertainty),
        "dem_id bigint, region_id bigint, yr int, populations array<double>",
    )
    zeros = F.array_repeat(F.lit(0.0), uncertainty.paths + 1)
    by_path = F.aggregate(F.collect_list("populations"), zeros, add_arrays)
    ranks = {
        name: round(level * (uncertainty.paths - 1))
        for name, level in QUANTILES.items()
    }
    return (
        by_race.groupBy(*key)
        .agg(by_path.alias("by_path"))
        .withColumn("shocked", F.sort_array(F.slice("by_path", 2, uncertainty.paths)))
        .select(
            *key,
            F.array_size("shocked").alias("paths"),
            to_count_or_null("by_path[0]").alias("baseline"),
            (array_sum("shocked", kind="double") / uncertainty.paths).alias("mean"),
            *[
                to_count_or_null(f"shocked[{rank}]").alias(name)
                for name, rank in ranks.items()
            ],
        )
    )


def rate_factors(uncertainty: Uncertainty, dem_id: int, years: int) -> np.ndarray:
    """Generate rate multipliers by year, component (births, deaths, in, out) and path. Path 0 has no shocks.

    The random draws depend only on the seed and the scenario, so a retried task generates the same paths.
    Paths are drawn in antithetic pairs, which centres them on the scenario.
    """
    rng = np.random.default_rng([uncertainty.seed, dem_id % 2**64])
    draws = rng.standard_normal((years, 4, (uncertainty.paths + 1) // 2))
    shocks = np.concatenate([np.zeros((years, 4, 1)), draws, -draws], axis=2)[
        :, :, : uncertainty.paths + 1
    ]
    shocks *= np.array(
        [uncertainty.fertility, uncertainty.mortality, *[uncertainty.migration] * 2]
    )[:, None]
    persistence = np.array([1.0, 1.0, *[uncertainty.migration_persistence] * 2])[
        :, None
    ]
    for year in range(1, years):
        shocks[year] += persistence * shocks[year - 1]
    return np.exp(shocks)


def _project_batches(
    uncertainty: Uncertainty, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one row per cohort array and year, with ``populations`` indexed by path."""
    for batch in batches:
        row_indices, years, populations = [], [], []
        for row_idx, row in enumerate(
            batch.select(["dem_id", "start_yr", "end_yr"]).to_pylist()
        ):
            year_range = range(row["start_yr"], row["end_yr"] + 1)
            factors = rate_factors(uncertainty, row["dem_id"], len(year_range))
            populations += _project_paths(
                batch["rungs"][row_idx].values, year_range, factors
            )
            row_indices += [row_idx] * len(year_range)
            years += year_range
        keys = batch.select(SCENARIO_REGION).take(pa.array(row_indices, pa.int32()))
        yield keys.append_column("yr", pa.array(years, pa.int32())).append_column(
            "populations", pa.array(populations, pa.list_(pa.float64()))
        )


def _field_to_numpy(structs: pa.Array, field: str, default: float) -> np.ndarray:
    return (
        pc.struct_field(structs, field)
        .cast(pa.float64(), safe=False)
        .fill_null(default)
        .to_numpy()
    )


def _rates_by_year(
    schedules: pa.Array, year_range: range
) -> Iterator[dict[str, np.ndarray]]:
    entries = schedules.flatten()
    lengths = schedules.value_lengths().fill_null(0).to_numpy()
    # Append each rate's default so that cohorts with no entry for a year can select it with index -1.
    rates = {
        name: np.append(_field_to_numpy(entries, name, default), default)
        for name, default in RATE_DEFAULTS.items()
    }
    for year in range(len(year_range)):
        entry_idx = np.where(year < lengths, lengths.cumsum() - lengths + year, -1)
        yield {name: values[entry_idx] for name, values in rates.items()}


def _project_paths(
    cohorts: pa.StructArray, year_range: range, factors: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the total population of a cohort array on every path, one year at a time."""
    age = cohorts.field("age").to_numpy()
    sex = cohorts.field("sex").to_numpy(zero_copy_only=False)
    cells = cohorts.field("cells")
    settled_lists = pc.struct_field(cells, "settled")
    settled = settled_lists.flatten()
    cohort_idx = np.repeat(
        np.arange(len(age)), settled_lists.value_lengths().fill_null(0).to_numpy()
    )
    is_derived = np.isin(
        settled.field("gq_type").to_numpy(zero_copy_only=False), DERIVED_GQ_TYPES
    )
    fixed_population = _field_to_numpy(settled, "held", 0.0)[~is_derived].sum()
    ratios = _field_to_numpy(settled, "ratio", 0.0)[is_derived, None]
    parent_idx = cohort_idx[is_derived]
    settled_residents = _field_to_numpy(cells, "settled_residents", 0.0)[
        parent_idx, None
    ]

    mobile = _field_to_numpy(cells, "mobile", np.nan)
    exists = ~np.isnan(mobile)
    persons = np.nan_to_num(mobile)[:, None]
    for rates, (fertility, mortality, inflow, outflow) in zip(
        _rates_by_year(cohorts.field("schedule"), year_range), factors
    ):
        rate = {name: values[:, None] for name, values in rates.items()}
        death_rate = rate["death_rate"]
        death_rate = np.where(
            death_rate < 1, np.minimum(death_rate * mortality, 1.0), death_rate
        )
        non_migrants = persons - sum(
            np.rint(persons * (rate[flow] * outflow)) for flow in ("dout", "fout")
        )
        arrivals = sum(
            np.rint(persons * (rate[flow] * inflow)) for flow in ("din", "fin")
        )

        has_birth_rate = exists & ~np.isnan(rates["birth_rate"])
        births = np.rint(
            non_migrants[has_birth_rate]
            * (rate["birth_rate"][has_birth_rate] * fertility)
        )
        male_births = np.trunc(
            births * MALE_BIRTH_SHARE + rate["random_number"][has_birth_rate]
        ).sum(axis=0)
        for sex_code, newborns in (
            ("M", male_births),
            ("F", births.sum(axis=0) - male_births),
        ):
            is_infant = (age == 0) & (sex == sex_code)
            arrivals[is_infant] += newborns - np.rint(newborns * death_rate[is_infant])

        exists = (_advance_age(exists.astype(int), age, sex) > 0) | (
            exists & (age == 0)
        )
        persons = (
            _advance_age(non_migrants - np.rint(non_migrants * death_rate), age, sex)
            + arrivals
        ) * exists[:, None]
        yield fixed_population + persons.sum(axis=0) + np.rint(
            (persons[parent_idx] + settled_residents) * ratios
        ).sum(axis=0)


def _advance_age(counts: np.ndarray, age: np.ndarray, sex: np.ndarray) -> np.ndarray:
    aged_counts = np.zeros_like(counts)
    below_top_idx = np.flatnonzero(age[:-1] < TOP_AGE)
    aged_counts[below_top_idx + 1] = counts[below_top_idx]
    for top_idx in np.flatnonzero(age == TOP_AGE):
        aged_counts[top_idx] += counts[(age >= TOP_AGE) & (sex == sex[top_idx])].sum(
            axis=0
        )
    return aged_counts
