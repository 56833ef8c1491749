"""Tests for rate repair against hand-calculated results. The data errors are synthetic."""

import pytest

from cohortcast import Inputs, ResultStore
from cohortcast.domain import RATE_KEY
from cohortcast.jobs.repair import repair_rates, with_repaired_rates
from tests.comparison import collect_sorted_rows


def test_repair_fills_gaps_logs_changes_and_is_idempotent(
    spark, tables, store, tmp_path
):
    for yr, rate in [
        (2011, None),
        (2012, 0.9),
        (2012, 0.25),
        (2013, 25.0),
        (2015, 1.0),
        (9999, 0.5),
    ]:
        tables.rate("DEATH", rate, yr=yr)
    tables.rate("DEATH", -0.1, yr=2016, age=31)
    tables.rate("DEATH", 0.5, sex="f")
    tables.rate("DEATH", 0.5, age=None)
    tables.add("migration_rates", din=0.5, dout=0.25)
    tables.add("migration_rates", yr=2012, din=5.0, dout=0.75)
    inputs = Inputs.from_folder(spark, tables.write())
    rates = repair_rates(inputs, store)

    assert collect_sorted_rows(
        rates.where("rate_type = 'DEATH' AND age = 30"),
        "yr",
        "given_rate",
        "rate",
        "status",
    ) == [
        (2011, None, 0.25, "carried"),
        (2012, 0.25, 0.25, "kept"),
        (2013, 25.0, 0.5, "interpolated"),
        (2014, None, 0.75, "interpolated"),
        (2015, 1.0, 1.0, "kept"),
        (2016, None, 1.0, "carried"),
    ]
    assert (
        collect_sorted_rows(rates.where("age = 31"), "rate", "status")
        == [(None, "unrepaired")] * 6
    )
    assert store.read("rate_repairs").count() == 4 + 6 + 1 + 4
    assert collect_sorted_rows(store.read("set_aside_rates"), "problem") == [
        ("bad_code",),
        ("bad_year",),
        ("null_key",),
    ]

    repaired_inputs = with_repaired_rates(inputs, store)
    expected = [(2011, 0.5, 0.25, None), (2012, 0.5, 0.75, None)]
    assert (
        collect_sorted_rows(
            repaired_inputs.migration_rates(), "yr", "din", "dout", "fin"
        )
        == expected
    )
    rerun_rates = repair_rates(
        repaired_inputs, ResultStore(spark, str(tmp_path / "again"))
    )
    assert collect_sorted_rows(rerun_rates, *RATE_KEY, "rate") == collect_sorted_rows(
        rates, *RATE_KEY, "rate"
    )


def test_with_repaired_rates_raises_if_repair_has_not_run(spark, tables, store):
    with pytest.raises(ValueError, match="no repaired rates"):
        with_repaired_rates(Inputs.from_folder(spark, tables.write()), store)
