"""Age bands. Band ``AA_BB`` covers ages AA to BB inclusive, and the last band extends to 102."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortcast.functions.arithmetic import ColumnOrName

# The bands by which labor force rates and income shares are published. Every income band is a union of
# consecutive work bands, so both models can share one banded table.
WORK_BANDS = (
    "00_04 05_09 10_14 15_17 18_19 20_20 21_21 22_24 25_29 30_34 35_39 40_44 "
    "45_49 50_54 55_59 60_61 62_64 65_66 67_69 70_74 75_79 80_84 85_99"
).split()
INCOME_BANDS = "18_24 25_34 35_44 45_54 55_59 60_64 65_74 75_99".split()

MAX_BANDED_AGE = 102
WORKING_AGE = 15
SENIOR_AGE = 65


def ages_of(band: str) -> range:
    min_age, max_age = map(int, band.split("_"))
    return range(min_age, (MAX_BANDED_AGE if max_age == 99 else max_age) + 1)


def age_band(age: ColumnOrName, bands: list[str]) -> Column:
    """Look up an age's band in a constant array; return null if no band covers it."""
    labels = {band_age: f"'{band}'" for band in bands for band_age in ages_of(band)}
    labels_sql = ", ".join(
        labels.get(band_age, "NULL") for band_age in range(MAX_BANDED_AGE + 1)
    )
    return F.get(F.expr(f"array({labels_sql})"), age)


def persons_by_work_band() -> Column:
    """Aggregate ``persons`` into an array with one sum per work band, null for a band without cells."""
    sums = (
        f"sum(if(age BETWEEN {ages[0]} AND {ages[-1]}, persons, NULL))"
        for ages in map(ages_of, WORK_BANDS)
    )
    return F.expr(f"array({', '.join(sums)})")
