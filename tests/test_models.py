"""Tests for estimates with no SQL equivalent, checked against brute force, known answers and holdout data."""

from collections import defaultdict
from itertools import product
from random import Random

import numpy as np
import pandas as pd
import pytest

from cohortcast import Inputs
from cohortcast.domain import BASE_REGION, CELL, COHORT, RUN_REGION_YEAR
from cohortcast.functions.bands import WORK_BANDS, ages_of
from cohortcast.models import mortality, neighbours, schedules
from cohortcast.models.clusters import cluster_profiles
from cohortcast.models.neighbours import SearchConfig, nearest_profiles
from cohortcast.models.paths import Uncertainty, rate_factors
from cohortcast.models.profiles import age_profiles
from cohortcast.models.volatility import estimate_uncertainty
from cohortcast.plans import estimates
from tests.comparison import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    fetch_sql_rows,
)


def sql_to_pandas(folder: str, query: str) -> pd.DataFrame:
    return pd.DataFrame(fetch_sql_rows(folder, query))


def compute_expected_profiles(folder: str) -> pd.DataFrame:
    cells = sql_to_pandas(folder, "base_cells").query("persons > 0 and 0 <= age <= 102")
    bands = cells["age"].map(
        {age: band for band in WORK_BANDS for age in ages_of(band)}
    )
    persons = (
        cells.groupby([*BASE_REGION, bands])["persons"]
        .sum()
        .unstack()
        .reindex(columns=WORK_BANDS)
        .fillna(0)
    )
    return persons.div(persons.sum(axis=1), axis=0)


@pytest.fixture
def many_regions(tables) -> str:
    """Write 400 profiles: a third are identical, one region appears in many versions, and some cells are invalid."""
    rng = Random(2)
    for index in range(400):
        key = {
            "base_population_id": index % 50,
            "region_id": 0 if index < 50 else index,
        }
        for age in (3, 20, 41, 68, 102):
            tables.cell(
                100 if index % 3 == 0 else rng.randrange(-20, 300), age=age, **key
            )
        tables.cell(500, age=999, **key)
        tables.cell(None, age=5, **key)
    return tables.write()


def assert_quantiles(estimated: pd.DataFrame, values: dict[tuple, list[float]]) -> None:
    assert len(estimated) == len(values) > 0
    for *group, size, p05, p50, p95 in estimated.itertuples(index=False):
        group_values = np.array(values[tuple(group)])
        assert size == len(group_values)
        for level, quantile in [(0.05, p05), (0.5, p50), (0.95, p95)]:
            assert quantile in group_values
            assert (group_values < quantile).mean() <= level + 0.01
            assert (group_values <= quantile).mean() >= level - 0.01


@pytest.mark.parametrize("folder", ["messy_folder", "medium_folder"])
def test_approx_archive_coverage_is_close_to_exact_count(request, spark, folder):
    folder, cell_columns = request.getfixturevalue(folder), ", ".join(CELL)
    not_null_filter = " AND ".join(f"{name} IS NOT NULL" for name in CELL)
    count_exprs = (
        f"count(*) AS row_count, count(DISTINCT (region_id, {cell_columns})) AS cells"
    )
    exact = run_sql(
        folder,
        f"SELECT yr, {count_exprs} FROM run_population WHERE {not_null_filter} GROUP BY ROLLUP (yr)",
    )
    estimated = {
        row.yr: row
        for row in estimates.approx_archive_coverage(spark, folder).collect()
    }
    assert len(estimated) == exact.num_rows
    for row in exact.to_pylist():
        assert estimated[row["yr"]].row_count == row["row_count"]
        assert estimated[row["yr"]].distinct_cells == pytest.approx(
            row["cells"], rel=0.03
        )


def test_schedule_fit_is_robust_to_noise_gaps_and_outliers(spark, tables):
    def peak(height: float, age: float, descent: float, ascent: float) -> np.ndarray:
        return height * np.exp(-descent * (ages - age) - np.exp(-ascent * (ages - age)))

    ages, rng = np.arange(101), Random(3)
    curve = (
        0.004
        + 0.02 * np.exp(-0.12 * ages)
        + peak(0.07, 23, 0.12, 0.4)
        + peak(0.02, 66, 0.3, 0.3)
    )
    # Synthetic data entry errors: two rates entered as percentages, a null and a wrong sign.
    bad_rates = {24: 100 * curve[24], 80: 100 * curve[80], 40: None, 50: -0.01}
    for age in set(range(101)) - {10, 11}:
        noisy_rate = curve[age] * rng.lognormvariate(0, 0.05)
        tables.add(
            "migration_rates",
            age=age,
            dout=bad_rates.get(age, noisy_rate),
            din=0.0,
            fin=noisy_rate if age < 5 else None,
        )
    folder = tables.write()

    fits = {
        fit.flow: fit
        for fit in estimates.migration_schedule_fit(spark, folder).collect()
    }
    statuses = {
        "din": "full",
        "dout": "full",
        "fin": "heights_only",
        "fout": "no_rates",
    }
    assert {flow: fit.status for flow, fit in fits.items()} == statuses
    assert [fits[flow].converged for flow in statuses] == [True, True, True, None]
    assert (
        fits["fin"].fitted[:5] == pytest.approx(curve[:5], rel=0.1)
        and fits["fout"].fitted is None
    )
    assert not any(fits["din"].fitted)
    assert fits["dout"].fitted == pytest.approx(curve, rel=0.1)
    assert fits["dout"].outliers == 2
    assert fits["dout"].career_peak_age == pytest.approx(26, abs=1)
    assert fits["dout"].retirement_peak_age == pytest.approx(66, abs=1)
    gap_df = estimates.smoothed_migration_rates(spark, folder).where(
        "flow = 'dout' AND age = 10"
    )
    assert collect_sorted_rows(gap_df, "rate", "fitted_rate") == [
        (None, pytest.approx(curve[10], rel=0.1))
    ]


def test_solvers_report_non_convergence_at_iteration_limit(
    spark, messy_folder, monkeypatch
):
    monkeypatch.setattr(schedules, "MOST_STEPS", 1)
    assert (
        not estimates.migration_schedule_fit(spark, messy_folder)
        .where("NOT converged")
        .isEmpty()
    )
    monkeypatch.setattr(mortality, "NEWTON_STEPS", 1)
    with pytest.raises(Exception, match="did not settle"):
        estimates.intrinsic_growth(spark, messy_folder).collect()


def test_cluster_count_matches_distinct_profiles_regardless_of_partitioning(
    spark, tables
):
    for region_id in range(9):
        tables.cell(10 + region_id, region_id=region_id, age=[3, 20, 41][region_id % 3])
    profiles = age_profiles(Inputs.from_folder(spark, tables.write()).base_cells())
    clusters = [
        cluster_profiles(profiles.repartition(num_partitions), 5)
        for num_partitions in (1, 4)
    ]
    assert_same_rows(*clusters)
    assert set(collect_sorted_rows(clusters[0], "cluster_no", "distance")) == {
        (0, 0.0),
        (1, 0.0),
        (2, 0.0),
    }


def test_comparisons_per_profile_grow_sublinearly_for_similar_regions(
    spark, monkeypatch
):
    original_compare = neighbours._compare
    pairs_per_profile = defaultdict(float)

    def spy_compare(groups, tracked):
        pairs_per_profile[size] += (
            groups.selectExpr("sum(pow(size(members), 2))").first()[0] / size
        )
        return original_compare(groups, tracked)

    monkeypatch.setattr(neighbours, "_compare", spy_compare)
    for size in (500, 4000):
        points = np.random.default_rng(size).dirichlet(
            np.full(len(WORK_BANDS), 500), size
        )
        profiles = pd.DataFrame(
            {
                "base_population_id": 1,
                "region_id": range(size),
                "shares": points.tolist(),
            }
        )
        matches = nearest_profiles(
            spark.createDataFrame(profiles), 5, SearchConfig(leaf_rows=200)
        ).toPandas()
        kth_distances = np.array(
            [np.sort(np.linalg.norm(points - point, axis=1))[5] for point in points]
        )
        assert (
            len(matches) == 5 * size
            and (
                matches["distance"] <= kth_distances[matches["region_id"]] + 1e-12
            ).mean()
            >= 0.9
        )
    assert pairs_per_profile[4000] < 2.2 * pairs_per_profile[500]


def test_neighbour_search_returns_all_candidates_when_fewer_than_k(spark, tables):
    for version, region_id, age in [(1, 1, 3), (2, 1, 20), (1, 2, 70)]:
        tables.cell(10, base_population_id=version, region_id=region_id, age=age)
    matches = estimates.similar_regions(spark, tables.write())
    assert collect_sorted_rows(
        matches, "region_id", "place", "neighbour_region_id"
    ) == [(1, 1, 2), (1, 1, 2), (2, 1, 1), (2, 2, 1)]


def compute_migration_totals(folder: str) -> pd.Series:
    cells = sql_to_pandas(folder, "stored_cells").query(
        "gq_type == 'HHP' and mildep == 'N' and persons > 0"
    )
    flows = sql_to_pandas(folder, "stored_flows").query("mig_dout >= 0")
    return flows.merge(
        cells.assign(yr=cells["yr"] + 1), on=[*RUN_REGION_YEAR, *COHORT]
    )[["mig_dout", "persons"]].sum()


def compute_household_totals(folder: str) -> pd.Series:
    cells = sql_to_pandas(folder, "base_cells").query(
        "gq_type == 'HHP' and persons > 0 and 0 <= households <= persons"
    )
    return cells[["households", "persons"]].sum()


def test_out_migration_follows_a_damped_trend(spark, tables):
    for yr, out_migrants in zip(range(2011, 2015), (10_000, 11_000, 12_100, 0)):
        tables.add("run_population", yr=yr - 1, persons=1_000_000)
        tables.add("run_flows", yr=yr, mig_dout=out_migrants)
    predictions = estimates.out_migration_model(spark, tables.write())
    assert collect_sorted_rows(predictions, "yr", "predicted") == [
        (2014, pytest.approx(12_100 * 1.1**0.8, rel=1e-3))
    ]


@pytest.mark.parametrize(
    "model", [estimates.out_migration_model, estimates.household_formation_model]
)
def test_holdout_counts_do_not_leak_into_predictions(spark, tables, model):
    predictions = []
    for holdout_count in (5, 95):
        for (offset, count), age in product([(0, 20), (1, holdout_count)], [30, 31]):
            tables.cell(100, region_id=offset, age=age + offset, households=count)
            tables.add(
                "run_population", yr=2010 + offset, age=age + offset, persons=100
            )
            tables.add("run_flows", yr=2011 + offset, age=age + offset, mig_dout=count)
        predictions.append(
            collect_sorted_rows(model(spark, tables.write()), "age", "predicted")
        )
    assert (
        predictions[0]
        == predictions[1]
        == [(31, pytest.approx(20)), (32, pytest.approx(20))]
    )


def test_estimate_uncertainty_recovers_volatility_despite_measurement_noise(
    spark, tables
):
    ground_truth = Uncertainty(
        paths=4000, fertility=0.05, mortality=0.08, migration=0.12
    )
    tables.add("migration_rates", din=0.04, fin=0.01, dout=0.05, fout=0.0)
    rng = Random(4)
    for yr, factors in enumerate(
        rate_factors(ground_truth, dem_id=1, years=16)[10:], 2010
    ):
        for region_id, (
            birth_factor,
            death_factor,
            inflow_factor,
            outflow_factor,
        ) in enumerate(factors.T):
            counts = {
                "births": round(12_000 * birth_factor * rng.lognormvariate(0, 0.04)),
                "deaths": round(8_000 * death_factor * rng.lognormvariate(0, 0.04)),
                "net_migration": round(50_000 * (inflow_factor - outflow_factor)),
            }
            tables.add(
                "observed_population",
                region_id=region_id,
                yr=yr,
                population=1_000_000,
                **counts,
            )
    inputs = Inputs.from_folder(spark, tables.write())
    estimated = estimate_uncertainty(inputs.observed_counts(), inputs.migration_rates())
    assert (
        estimated.fertility,
        estimated.mortality,
        estimated.migration,
    ) == pytest.approx((0.05, 0.08, 0.12), rel=0.12)
    assert (
        estimate_uncertainty(
            inputs.observed_counts().limit(0), inputs.migration_rates()
        )
        == Uncertainty()
    )
