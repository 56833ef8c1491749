"""Tests for the population projection jobs: outputs and handling of retries, interruptions and corrections."""

import pytest

from cohortcast import Inputs
from cohortcast.jobs.legacy import LegacyConfig, run_legacy
from cohortcast.jobs.refresh import refresh_forecast, save_forecast
from cohortcast.plans.reports import report_population_trend
from tests.comparison import collect_sorted_rows
from tests.tables import DECEMBER_TIMESTAMP


@pytest.fixture
def hamlet(tables):
    """Build inputs for 100 women with a 10% annual death rate over two years."""
    tables.add("dem_scenarios", end_yr=2012)
    tables.add("econ_scenarios")
    tables.cell(100, not_mil=100)
    tables.rate("DEATH", 0.1)
    tables.rate("DEATH", 0.1, yr=2012, age=31)
    return tables


def raise_runtime_error(*_args):
    raise RuntimeError("stopped")


@pytest.fixture
def runaway(tables):
    """Build synthetic inputs where the infant population (region 1 only) grows fivefold per year in scenario 2."""
    tables.add("econ_scenarios")
    for dem_id, din in [(1, 1.0), (2, 5.0)]:
        tables.add(
            "dem_scenarios", dem_id=dem_id, migration_rate_id=dem_id, end_yr=2050
        )
        tables.add("model_runs", run_id=dem_id, dem_id=dem_id)
        for yr in range(2011, 2051):
            tables.add(
                "migration_rates", migration_rate_id=dem_id, yr=yr, age=0, din=din
            )
    tables.cell(100, age=0, not_mil=100)
    tables.cell(7, region_id=2, gq_type="COL")
    return tables


def expected_overflow_populations(first_yr: int) -> list[tuple]:
    growth_params = {(1, 1): (100, 1), (1, 2): (7, 1), (2, 1): (100, 5), (2, 2): (7, 1)}
    years = range(first_yr, 2051)
    rows = [
        (*key, yr, base * growth ** (yr - 2010))
        for key, (base, growth) in growth_params.items()
        for yr in years
    ]
    return [(*key, persons if persons < 2**53 else None) for *key, persons in rows]


def test_legacy_model_isolates_overflow_to_affected_region(spark, hamlet, store):
    for rate_type, rate in {
        "DOUT": 0.0,
        "FOUT": 0.0,
        "DIN": 1e30,
        "FIN": 0.0,
        "BIRTH": 1e30,
    }.items():
        hamlet.rate(rate_type, rate)
    hamlet.add("random_numbers", random_number=0.5)
    hamlet.cell(7, region_id=2, gq_type="COL")
    run_legacy(
        Inputs.from_folder(spark, hamlet.write()), store, LegacyConfig(end_yr=2011)
    )
    assert collect_sorted_rows(store.read("summary"), "region_id", "population") == [
        (1, None),
        (2, 7),
    ]
    assert collect_sorted_rows(store.read("overflows")) == [(1, 1, 2011)]


def test_legacy_model_accepts_custom_household_code(spark, hamlet, store):
    for rate_type in ("DOUT", "FOUT", "DIN", "FIN"):
        hamlet.rate(rate_type, 0.0)
    hamlet.cell(50, gq_type="HP")
    run_legacy(
        Inputs.from_folder(spark, hamlet.write()),
        store,
        LegacyConfig(end_yr=2011, household_code="HP"),
    )
    cells_df = store.read("population", yr=2011).where("persons > 0")
    assert collect_sorted_rows(cells_df, "gq_type", "age", "persons") == [
        ("HHP", 30, 100),
        ("HP", 31, 45),
    ]


def test_legacy_model_runs_from_config_file(spark, hamlet, store, tmp_path):
    for rate_type, rate in {
        "DOUT": 0.2,
        "FOUT": 0.0,
        "DIN": 0.05,
        "FIN": 0.01,
        "DEATH": 0.25,
    }.items():
        hamlet.rate(rate_type, rate, 4, yr=2020)
    config_path = tmp_path / "forecast.toml"
    config_path.write_text(
        "dem_ids = [1]\nstart_yr = 2020\nend_yr = 2020\nlegacy_rate_id = 4\n"
    )
    run_legacy(
        Inputs.from_folder(spark, hamlet.write()),
        store,
        LegacyConfig.from_file(str(config_path)),
    )

    assert collect_sorted_rows(
        store.read("net_migration"), "run_id", "yr", "mig_out_net", "mig_in_net"
    ) == [(1, 2020, 20, 6)]
    assert collect_sorted_rows(store.read("non_migrating"), "yr", "non_mig_pop") == [
        (2020, 80)
    ]
    assert collect_sorted_rows(store.read("deaths"), "yr", "deaths") == [(2020, 20)]
    assert collect_sorted_rows(store.read("survived"), "yr", "survived") == [(2020, 60)]
    assert collect_sorted_rows(store.read("summary"), "yr", "population") == [
        (2020, 66)
    ]
    assert collect_sorted_rows(
        store.read("population").where("persons > 0"), "yr", "age"
    ) == [(2019, 30), (2020, 31)]


def test_refresh_handles_added_changed_and_removed_scenarios(spark, hamlet, store):
    changed = hamlet.add("dem_scenarios", dem_id=2)
    removed = hamlet.add("dem_scenarios", dem_id=3)
    hamlet.cell(10, base_population_id=2, region_id=2)
    save_forecast(Inputs.from_folder(spark, hamlet.write()), store)
    changed["base_population_id"] = 2
    hamlet.rows["dem_scenarios"].remove(removed)
    hamlet.add("dem_scenarios", dem_id=4)
    inputs = Inputs.from_folder(spark, hamlet.write())

    assert collect_sorted_rows(refresh_forecast(inputs, store, DECEMBER_TIMESTAMP)) == [
        (2, 2),
        (4, 1),
    ]
    expected = [(1, 1, 81), (2, 2, 9), (4, 1, 90)]
    assert (
        collect_sorted_rows(
            store.read("final_population"), "dem_id", "region_id", "persons"
        )
        == expected
    )
    assert refresh_forecast(inputs, store, DECEMBER_TIMESTAMP).isEmpty()


def test_refresh_raises_without_saved_forecast(spark, hamlet, store):
    with pytest.raises(ValueError, match="no forecast"):
        refresh_forecast(
            Inputs.from_folder(spark, hamlet.write()), store, DECEMBER_TIMESTAMP
        )
