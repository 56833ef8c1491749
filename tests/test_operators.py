"""Tests for core operators: rounding, age bands, and skew-resistant joins and running totals."""

import statistics
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortcast import catalog
from cohortcast.functions.arithmetic import growth_multiplier, headcount
from cohortcast.functions.bands import INCOME_BANDS, WORK_BANDS, age_band, ages_of
from cohortcast.operators import skew
from cohortcast.operators.skew import (
    compute_exact_medians,
    fan_out,
    with_preceding_aggregates,
)
from cohortcast.plans.adjustments import control_to_state_totals, migration_calibration
from tests.comparison import assert_same_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return a DataFrame skewed towards group 0, with negative, duplicate and widely spread values."""
    rng = Random(1)
    values = [-(2**40), -3, 0, 1, 2, 17, 18, 2**50]
    rows = [
        (rng.choice([0] * 20 + list(range(9))), index * 3 - 200, rng.choice(values))
        for index in range(150)
    ]
    return spark.createDataFrame(rows, "grp int, place bigint, value bigint")


def test_headcount_rounds_half_to_even(spark):
    persons = spark.createDataFrame(
        [(-5,), (-1,), (1,), (3,), (5,), (None,)], "persons bigint"
    )
    counts = persons.select("persons", headcount("persons", F.lit(0.5)))
    assert collect_sorted_rows(counts) == [
        (None, None),
        (-5, -2),
        (-1, 0),
        (1, 0),
        (3, 2),
        (5, 2),
    ]


def test_growth_starts_after_the_base_year(spark):
    years = spark.createDataFrame(
        [(2013, 0.5), (2014, None), (2015, None), (2017, 0.5)], "yr int, growth double"
    )
    multipliers = years.select("yr", growth_multiplier("growth"))
    assert collect_sorted_rows(multipliers) == [
        (2013, 0.0),
        (2014, 0.0),
        (2015, None),
        (2017, 1.5),
    ]


def test_age_band_maps_ages_to_labels(spark):
    ages = spark.createDataFrame([(-1,), (0,), (17,), (20,), (102,), (103,)], "age int")
    assert collect_sorted_rows(
        ages.select("age", age_band("age", WORK_BANDS), age_band("age", INCOME_BANDS))
    ) == [
        (-1, None, None),
        (0, "00_04", None),
        (17, "15_17", None),
        (20, "20_20", "18_24"),
        (102, "85_99", "75_99"),
        (103, None, None),
    ]


@pytest.mark.parametrize("income_band", INCOME_BANDS)
def test_income_bands_align_with_work_band_boundaries(income_band):
    work_band_ages = [
        ages for ages in map(ages_of, WORK_BANDS) if ages[0] in ages_of(income_band)
    ]
    assert [age for ages in work_band_ages for age in ages] == list(
        ages_of(income_band)
    )


@pytest.mark.parametrize(("broadcast_rows", "in_slices"), [(40, False), (39, True)])
def test_fan_out_broadcasts_only_within_row_threshold(
    spark, lopsided, capsys, monkeypatch, broadcast_rows, in_slices
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(skew, "USERS_PER_SLICE", 4)
    runs = spark.range(40).selectExpr(
        "id AS run_id", "int(if(id < 30, 0, nullif(id % 12, 7))) AS grp"
    )
    joined_df = fan_out(lopsided, runs, ["grp"])
    joined_df.explain()
    assert ("SortMergeJoin" in capsys.readouterr().out) == in_slices
    assert_same_rows(joined_df, lopsided.join(runs, "grp"))


@pytest.fixture
def too_large_to_broadcast(spark, monkeypatch):
    """Disable size-based broadcasts so that small tables use the same join strategies as large ones."""
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(skew, "USERS_PER_SLICE", 2)
    conf_keys = [
        "spark.sql.autoBroadcastJoinThreshold",
        "spark.sql.adaptive.autoBroadcastJoinThreshold",
    ]
    original_conf = {key: spark.conf.get(key) for key in conf_keys}
    for key in conf_keys:
        spark.conf.set(key, "-1")
    yield
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.mark.parametrize("block_bits", [0, 4, 16])
def test_blockwise_running_totals_match_window_aggregates(lopsided, block_bits):
    aggregates = {
        "sum_before": (F.sum, F.col("value")),
        "last_place": (F.max, F.col("place")),
    }
    preceding_window = (
        Window.partitionBy("grp")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    window_columns = {
        name: agg_func(value).over(preceding_window)
        for name, (agg_func, value) in aggregates.items()
    }
    blockwise_df = with_preceding_aggregates(
        lopsided, ["grp"], F.col("place"), aggregates, block_bits
    )
    assert_same_rows(blockwise_df, lopsided.withColumns(window_columns))


def test_medians_are_exact(lopsided):
    rows = lopsided.collect()
    expected = {
        (
            row.grp,
            statistics.median(other.value for other in rows if other.grp == row.grp),
        )
        for row in rows
    }
    assert collect_sorted_rows(
        compute_exact_medians(lopsided, ["grp"], "value", block_bits=2)
    ) == sorted(expected)


def test_controlled_cells_sum_to_target_without_floating_point_error(spark, tables):
    target = 2**52 + 1
    tables.add(
        "outside_forecasts",
        publisher="state",
        measure_name="population",
        amount=float(target),
    )
    for age in (3, 1, 2):
        tables.add("run_population", age=age, persons=10**17)
    cells = control_to_state_totals(spark, tables.write())
    assert collect_sorted_rows(cells, "age", "controlled") == [
        (1, target // 3 + 1),
        (2, target // 3 + 1),
        (3, target // 3),
    ]


def test_calibration_finds_minimum_factor_or_flags_unreachable_target(spark, tables):
    tables.add("dem_scenarios")
    tables.add("migration_rates", din=0.5, fin=None, dout=0.25, fout=-1.0)
    for region_id, target in enumerate([-600.0, 0.5, 7680.0, 7681.0]):
        tables.cell(2048, region_id=region_id)
        forecast = {
            "region_id": region_id,
            "measure_name": "net_migration",
            "amount": target,
        }
        tables.add("outside_forecasts", publisher="state", **forecast)
    calibrated_df = migration_calibration(spark, tables.write())
    assert collect_sorted_rows(
        calibrated_df, "region_id", "factor", "net_migration", "reached"
    ) == [
        (0, 0.0, -512, True),
        (1, 513 / 1024, 1, True),
        (2, 8.0, 7680, True),
        (3, 8.0, 7680, False),
    ]
