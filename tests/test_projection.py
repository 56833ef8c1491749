"""Tests for the two population models against hand-calculated results."""

import pytest
from pyspark.sql import functions as F

from cohortcast import Inputs
from cohortcast.operators import legacy
from cohortcast.operators.scenarios import get_legacy_scenarios
from tests.comparison import collect_sorted_rows

CELL_KEY = ["age", "sex", "gq_type", "mildep"]


@pytest.fixture
def village(tables):
    """Build a small population: 1,000 women aged 30, cohorts aged 31, infants of both sexes, and centenarians."""
    tables.add("dem_scenarios")
    tables.cell(1000)
    tables.cell(200, age=31)
    tables.cell(50, age=31, mildep="Y")
    tables.cell(25, age=31, gq_type="INS")
    tables.cell(7, age=31, gq_type="COL")
    tables.cell(40, age=0)
    tables.cell(40, age=0, sex="M")
    tables.cell(10, age=100)
    tables.cell(3, age=101)
    tables.add("random_numbers", random_number=0.4)
    tables.rate("BIRTH", 0.1)
    for age, sex, rate in [
        (30, "F", 0.01),
        (31, "F", 0.02),
        (0, "F", 0.05),
        (0, "M", 0.1),
        (100, "F", 0.25),
    ]:
        tables.rate("DEATH", rate, age=age, sex=sex)
    return tables


def test_legacy_one_year_projection_matches_hand_calculation(spark, village):
    for age, sex in [(30, "F"), (0, "F"), (0, "M"), (100, "F")]:
        for rate_type, rate in {
            "DOUT": 0.05,
            "FOUT": 0.0025,
            "DIN": 0.1,
            "FIN": 0.0,
        }.items():
            village.rate(rate_type, rate, age=age, sex=sex)
    village.rate("INS", 0.01, age=31)
    inputs = Inputs.from_folder(spark, village.write())
    cells = legacy.project(inputs, get_legacy_scenarios(inputs)).where(
        "gq_type IS NOT NULL AND NOT persons <=> 0"
    )

    # In-migrants are aged with the survivors, no newborn dies, and nobody reaches 101. Age 31 has no migration rates.
    assert collect_sorted_rows(cells, *CELL_KEY, "persons") == [
        (0, "F", "HHP", "N", 47),
        (0, "M", "HHP", "N", 48),
        (1, "F", "HHP", "N", 38 - 2 + 4),
        (1, "M", "HHP", "N", 38 - 4 + 4),
        (31, "F", "COL", "N", 7),
        (31, "F", "HHP", "N", 939 + 100),
        (31, "F", "HHP", "Y", 50),
        (31, "F", "INS", "N", 10 + 0),
        (32, "F", "HHP", "N", None),
    ]
