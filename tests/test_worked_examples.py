"""Tests for the built-in queries on small synthetic tables, checked against hand-calculated results."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

import pytest

from cohortcast import catalog
from cohortcast.domain import CELL, SCENARIO_REGION
from cohortcast.plans import first_year
from tests.comparison import collect_sorted_rows
from tests.tables import DECEMBER_TIMESTAMP, InputTablesBuilder, add_town

QUERIES = catalog.discover_queries()


def village(tables: InputTablesBuilder) -> None:
    """Add female cohorts aged 0, 30 and 31, with no male cohort and no cohort that will age into 30."""
    tables.add("dem_scenarios", desc_short="Base")
    tables.add("model_runs")
    for persons, age, gq_type in [
        (40, 0, "HHP"),
        (1000, 30, "HHP"),
        (200, 31, "HHP"),
        (25, 31, "INS"),
    ]:
        tables.cell(persons, age=age, gq_type=gq_type)
    tables.add("migration_rates", dout=0.05, fout=0.0025, din=0.3, fin=0.0)
    tables.add("migration_rates", age=31, dout=None, fout=0.0, din=0.1, fin=0.0175)
    tables.add("random_numbers", random_number=0.4)
    tables.rate("BIRTH", 0.1)
    for age, sex, rate in [
        (0, "F", 0.05),
        (0, "M", 0.1),
        (30, "F", 0.01),
        (31, "F", 0.03),
    ]:
        tables.rate("DEATH", rate, age=age, sex=sex)
    tables.rate("DEATH", 0.02, age=31, loaded_at=DECEMBER_TIMESTAMP)
    tables.rate("HOUSEHOLDER", 0.5, age=31, loaded_at=DECEMBER_TIMESTAMP)
    for rate_type, rate in [
        ("DOUT", 0.05),
        ("FOUT", 0.0025),
        ("DIN", 0.3),
        ("DIN", 0.1),
        ("FIN", 0.0),
    ]:
        tables.rate(rate_type, rate)
    tables.rate("INS", 0.01, age=31)


def archive(tables: InputTablesBuilder) -> None:
    """Add two runs that end a year early. Region 1's 2011 population is 125 in run 1 and 100 in run 2."""
    tables.add("dem_scenarios", end_yr=2012)
    for run_id in (1, 2):
        tables.add("model_runs", run_id=run_id)
    for region_id, yr, persons in [(1, 2010, 100), (2, 2010, 50), (2, 2011, 100)]:
        tables.add("run_population", region_id=region_id, yr=yr, persons=persons)
    tables.add("run_population", age=31, persons=90)
    tables.add("run_population", age=0, sex="M", race_ethn="W", persons=10)
    tables.add("run_population", age=70, gq_type="INS", persons=25)
    for age, race, persons in [(31, "H", 7), (31, "H", 80), (5, "B", 20)]:
        tables.add("run_population", run_id=2, age=age, race_ethn=race, persons=persons)
    tables.add("run_flows", mig_dout=6, mig_fout=1, mig_din=3, deaths=5, new_born=12)
    for region_id, yr, population in [
        (1, 2010, 200),
        (1, 2011, 200),
        (2, 2010, 20),
        (2, 2011, 50),
    ]:
        tables.add(
            "observed_population", region_id=region_id, yr=yr, population=population
        )
    forecasts = [
        ("state", 1, "population", 100),
        ("state", 1, "births", 10),
        ("state", 2, "population", 125),
    ]
    for publisher, region_id, name, amount in [
        *forecasts,
        ("peer_dem", 1, "population", 110),
    ]:
        tables.add(
            "outside_forecasts",
            publisher=publisher,
            region_id=region_id,
            measure_name=name,
            amount=amount,
        )


def two_by_two(tables: InputTablesBuilder) -> None:
    """Add two regions and two equal-sized age bands with an odds ratio of 4, which raking preserves."""
    for region_id, children, adults, target in [(1, 20, 10, 14), (2, 10, 20, 4)]:
        tables.add("run_population", region_id=region_id, age=3, persons=children)
        tables.add("run_population", region_id=region_id, persons=adults)
        forecast = {
            "region_id": region_id,
            "measure_name": "population",
            "amount": target,
        }
        tables.add("outside_forecasts", publisher="state", **forecast)


def town(tables: InputTablesBuilder) -> None:
    """Add economic inputs where scenario 2 doubles jobs per worker, one sector lacks a share and one lacks pay."""
    add_town(tables)
    tables.add("econ_scenarios", econ_id=2, ur1_id=7, ur2_id=8, lj_id=2)
    tables.add("model_runs", run_id=2, econ_id=2)
    tables.econ_rate("jlw", 2.5, 2, yr=2016)
    tables.econ_rate("annual_pay", 99.0, yr=2016, sector="Mines")
    tables.econ_rate("sector_share", 0.5, yr=2030, sector="Trade")
    for name, amount in [("interest", 500), ("labor_force", 1000)]:
        tables.add(
            "outside_forecasts",
            publisher="peer_econ",
            yr=2016,
            measure_name=name,
            amount=amount,
        )


def mayflies(tables: InputTablesBuilder) -> None:
    """Add death rates: 50% at ages 0 and 1 (version 1), halving yearly (2), and odds doubling with age (3)."""
    tables.add("dem_scenarios")
    tables.cell(100, age=1)
    tables.rate("BIRTH", 0.5, age=1)
    for yr, population in [(2010, 200), (2011, 100)]:
        tables.add("observed_population", yr=yr, population=population)
    for version, age, rate in [(1, 0, 0.5), (1, 1, 0.5), (2, 0, 0.4)]:
        tables.rate("DEATH", rate, version, age=age)
    for yr, rate in [(2011, 0.08), (2012, 0.04), (2013, 0.02)]:
        tables.rate("DEATH", rate, 2, yr=yr)
    for age in range(91, 101):
        tables.rate("DEATH", 1 / (1 + 2 ** (101 - age)), 3, age=age)


class Case(NamedTuple):
    tables: Callable[[InputTablesBuilder], None]
    query: str
    columns: str
    expected: list[tuple]
    where: str = "true"


FIRST_RUN_REGION_2011_FILTER = "run_id = 1 AND region_id = 1 AND yr = 2011"
STEP_CASES = [
    # Migrant counts round half to even: 2.5 becomes 2 and 3.5 becomes 4.
    Case(
        village,
        "migration_flows",
        "age mig_dout mig_fout mig_din mig_fin non_mig_pop",
        [
            (0, 0, 0, 0, 0, 40),
            (30, 50, 2, 300, 0, 948),
            (31, 0, 0, 0, 0, 25),
            (31, 0, 0, 20, 4, 200),
        ],
    ),
    Case(
        village,
        "non_migrating_ungated",
        "age non_mig_pop",
        [(0, None), (30, 948), (31, None), (31, None)],
    ),
    Case(
        village,
        "deaths_by_type",
        "age deaths_hhp_non_mil ins_n",
        [(0, 2, None), (30, 9, None), (31, 4, 0)],
    ),
    Case(
        village,
        "births_by_mother_cohort",
        "age births births_m births_f",
        [(30, 95, 48, 47)],
    ),
    Case(
        village,
        "newborn_survival",
        "sex new_deaths new_born_survived",
        [("F", 2, 45), ("M", 5, 43)],
    ),
    Case(village, "total_deaths", "age deaths", [(0, 2 + 2), (30, 9), (31, 4)]),
    Case(
        village,
        "aged_survivors",
        "age survivors",
        [(0, 0), (1, 38), (31, 25), (31, 939), (32, 196)],
    ),
    Case(
        village,
        "new_population",
        "age sex new_pop",
        [(0, "F", 45), (30, "F", 300), (31, "F", 24)],
    ),
    Case(village, "lost_arrivals_audit", "age arrivals", [(30, 300)]),
    Case(
        village,
        "first_year_population",
        "age persons",
        [(0, 45), (1, 38), (31, 120), (31, 963), (32, 196)],
    ),
    Case(
        village,
        "legacy_net_migration",
        "mig_out_net mig_in_net",
        [(None, None), (None, None), (52, 100)],
    ),
    Case(
        village,
        "legacy_non_migrating",
        "age non_mig_pop",
        [(0, None), (30, 948), (31, None), (31, 25)],
    ),
    Case(
        village,
        "legacy_deaths",
        "age deaths survived",
        [(30, 9, 939), (31, 0, 25)],
        "non_mig_pop > 0",
    ),
    Case(
        village,
        "legacy_group_quarters",
        "gq_type persons",
        [("HHP", 200), ("INS", 2), ("OTH", 0)],
        "age = 31",
    ),
    Case(
        village,
        "legacy_first_year_population",
        "persons",
        [(10,), (47,), (48,), (1039,)],
        "persons > 0",
    ),
]
EXTRACT_CASES = [
    Case(
        village,
        "base_population_extract",
        "persons households",
        [(25, 0), (40, 0), (200, 0), (1000, 0)],
    ),
    Case(
        village,
        "group_quarters_ratio",
        "hhp_persons ratio",
        [(200, 0), (200, 0.125)],
        "age = 31",
    ),
    Case(
        village,
        "scenario_rate_extract",
        "age dout birth_rate death_rate householder_rate random_number",
        [(30, 0.05, 0.1, 0.01, None, 0.4), (31, None, None, 0.02, 0.5, None)],
        "age > 0",
    ),
    Case(
        village,
        "legacy_rate_extract",
        "age din ins_ratio",
        [(30, 0.1, None), (31, None, 0.01)],
        "age > 0",
    ),
    Case(
        village, "pivot_migration_rates", "din dout fin fout", [(0.2, 0.05, 0, 0.0025)]
    ),
    Case(
        village,
        "scenario_catalog",
        "label run_count latest_run_id",
        [("ID: 1, Description: Base", 1, 1)],
    ),
    Case(archive, "latest_run", "run_id", [(2,)]),
    Case(
        town,
        "econ_rate_extract",
        "ur1 jlw income_multiplier",
        [(0.05, 1.25, 0.25), (0.05, 2.5, 0.25)],
    ),
    Case(
        town,
        "labor_rate_extract",
        "econ_id age_cat lfpr ur2",
        [(1, "30_34", 0.8, 0.1), (2, "30_34", 0.8, 0.1)],
    ),
    Case(
        town,
        "income_share_extract",
        "econ_id income_share",
        [(1, 0.25), (2, 0.25)],
        "income_type = 'wagp'",
    ),
    Case(
        town,
        "sector_rate_extract",
        "sector sector_share annual_pay",
        [("Farms", 0.25, 10), ("Mines", None, 99), ("Trade", 0.75, 20)],
        "econ_id = 1 AND yr = 2016",
    ),
]
REPORT_CASES = [
    Case(
        archive,
        "report_population_trend",
        "population births net_migration",
        [(125, 12, -4)],
        FIRST_RUN_REGION_2011_FILTER,
    ),
    Case(
        archive,
        "report_latest_run_series",
        "run_id measure_name amount",
        [(2, "Population", 100)],
        "amount <> 0",
    ),
    Case(
        archive,
        "report_population_by_race",
        "black_nh hispanic white_nh",
        [(0, 100, 0), (0, 115, 10), (20, 80, 0)],
    ),
    Case(
        archive,
        "report_race_share",
        "race_ethn ratio_rounded",
        [("H", 0.92), ("W", 0.08)],
        FIRST_RUN_REGION_2011_FILTER,
    ),
    Case(
        archive,
        "report_age_pyramid",
        "age ratio",
        [(0, -0.08), (31, 0.72), (70, 0.2)],
        FIRST_RUN_REGION_2011_FILTER,
    ),
    Case(
        archive,
        "report_age_structure",
        "seniors dependency_ratio median_age",
        [(25, 35 / 90, 31)],
        FIRST_RUN_REGION_2011_FILTER,
    ),
    Case(
        archive,
        "population_rollup",
        "total_level race_ethn persons",
        [(5, "H", 215), (5, "W", 10), (7, None, 225)],
        "run_id = 1 AND yr = 2011 AND total_level IN (5, 7)",
    ),
    Case(
        archive,
        "fastest_growing_regions",
        "place region_id growth_ratio",
        [(1, 2, 2), (2, 1, 1.25)],
    ),
    Case(village, "report_fertility", "race_label fertility_rate", [("Hispanic", 0.1)]),
    Case(
        village,
        "report_death_profile",
        "group_label death_rate",
        [("Hispanic - Male", 0.1)],
        "sex = 'M'",
    ),
    Case(
        mayflies,
        "report_selector_domains",
        "row_count",
        [(1,), (2,), (4,), (9,)],
        "selector = 'version'",
    ),
]
COMPARISON_CASES = [
    Case(
        archive,
        "compare_demographic",
        "measure_name state_amount run_amount peer_amount",
        [("births", 10, 12, None), ("population", 100, 125, 110)],
        FIRST_RUN_REGION_2011_FILTER,
    ),
    Case(
        town,
        "compare_income",
        "measure_name run_amount ratio",
        [("interest", 625, 1.25)],
    ),
    Case(
        town,
        "compare_employment",
        "measure_name run_amount ratio",
        [("labor_force", 800, 0.8)],
    ),
    Case(
        archive,
        "forecast_gap_by_horizon",
        "horizon mean_gap mean_abs_gap",
        [(0, 0, 0), (1, 0.025, 0.225)],
    ),
    Case(
        archive,
        "forecast_backtest",
        "pairs mean_error mean_abs_error no_change_error",
        [(2, 0.025, 0.225, 0.3)],
    ),
    Case(
        mayflies,
        "interval_coverage",
        "horizon pairs within_50 within_90 below_90",
        [(1, 1, 1, 1, 0)],
    ),
    Case(
        archive,
        "run_spread",
        "low median high low_run_id",
        [(100, 112.5, 125, 2)],
        "run_count > 1",
    ),
    Case(
        archive,
        "run_difference",
        "cells_added cells_removed net_change abs_change",
        [(1, 2, -25, 65)],
    ),
    Case(
        mayflies,
        "rate_version_diff",
        "rate_version added removed max_change",
        [(2, 1, 1, 0.1)],
        "changed = 1",
    ),
]
MODEL_CASES = [
    Case(
        two_by_two,
        "raked_population",
        "region_id persons fitted",
        [(1, 10, 6), (1, 20, 8), (2, 10, 1), (2, 20, 3)],
    ),
    Case(
        mayflies,
        "life_table",
        "age alive life_expectancy",
        [(0, 1, 1.25), (1, 0.5, 1), (2, 0.25, 0.5), (3, 0, None)],
        "rate_version = 1 AND age <= 3",
    ),
    Case(
        mayflies,
        "intrinsic_growth",
        "net_reproduction growth_factor",
        [(0.35**2, 0.35)],
    ),
    Case(
        mayflies,
        "mortality_trend_fit",
        "rate_version year_count yearly_factor",
        [(2, 3, 0.5)],
    ),
    Case(
        mayflies,
        "old_age_mortality_fit",
        "rate_version odds_factor rate_101",
        [(3, 2, 0.5)],
    ),
    Case(
        town,
        "economic_scenario_sweep",
        "econ_id jobs_total personal_income income_ratio",
        [
            (1, 1026, 26_672, 1),
            (2, 2052, 1710 * 17.5 + 1330 + 7 * 625 + 6000, 41_630 / 26_672),
        ],
    ),
    Case(
        village, "stream_scenario_impact", "edits", [(1,), (4,)], "rate_type = 'DEATH'"
    ),
]


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory) -> Iterator[dict[int, Future]]:
    """Yield result futures for the selected cases, run concurrently because one small query leaves most cores idle."""

    def run_case(case: Case, tables: InputTablesBuilder) -> list[tuple]:
        case.tables(tables)
        return collect_sorted_rows(
            QUERIES[case.query](spark, tables.write()).where(case.where),
            *case.columns.split(),
        )

    cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        id(case): pool.submit(
            run_case, case, InputTablesBuilder(tmp_path_factory.mktemp("case"))
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


def test_first_year_steps_reconcile_with_final_population(spark, medium_folder):
    def collect_civilian_household_counts(
        query: Callable, count_column: str
    ) -> dict[tuple, int]:
        pdf = query(spark, medium_folder).toPandas()
        pdf = (
            pdf.query("gq_type == 'HHP' and mildep == 'N'") if "gq_type" in pdf else pdf
        )
        return pdf.set_index([*SCENARIO_REGION, *CELL[:3]])[count_column].to_dict()

    survivor_counts = collect_civilian_household_counts(
        first_year.aged_survivors, "survivors"
    )
    arrivals = collect_civilian_household_counts(first_year.new_population, "new_pop")
    expected_population = {
        cell: survivors + arrivals.get(cell, 0)
        for cell, survivors in survivor_counts.items()
    }
    unmatched = {
        cell: persons
        for cell, persons in arrivals.items()
        if persons and cell not in survivor_counts
    }
    assert expected_population == collect_civilian_household_counts(
        first_year.first_year_population, "persons"
    )
    assert unmatched == collect_civilian_household_counts(
        first_year.lost_arrivals_audit, "arrivals"
    )


@pytest.mark.parametrize(
    ("query", "order"),
    [
        ("report_population_trend", "run_id region_id yr"),
        ("report_population_by_race", "run_id region_id yr"),
        ("report_fertility", "race_label yr"),
        ("report_death_profile", "age yr"),
        ("scenario_catalog", "kind scenario_id"),
    ],
)
def test_report_is_sorted_by_expected_columns(spark, medium_folder, query, order):
    keys = [
        [row[name] for name in order.split()]
        for row in QUERIES[query](spark, medium_folder).collect()
    ]
    assert keys == sorted(keys) and keys[0] != keys[-1]
