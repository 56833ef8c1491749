"""The components of population change, for one cell and one year.

The single-year tables and the multi-year projection are both built from these expressions.
Counts are returned as integer-valued doubles and are cast only when an output table is built.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortcast.domain import MALE_BIRTH_SHARE, DERIVED_GQ_TYPES
from cohortcast.functions.arithmetic import (
    ColumnOrName,
    column,
    or_zero,
    rounded_product,
)


def is_household() -> Column:
    return F.expr("gq_type = 'HHP'")


def is_mobile() -> Column:
    """Match non-military household cells, the only ones subject to migration, deaths, births and aging."""
    return F.expr("gq_type = 'HHP' AND mildep = 'N'")


def is_derived_gq() -> Column:
    """Match institutional and other group quarters, whose size is derived from the household population."""
    return F.col("gq_type").isin(DERIVED_GQ_TYPES)


def migrant_count(persons: ColumnOrName, rate: ColumnOrName) -> Column:
    """Return the number of migrants, treating a null rate as 0."""
    return rounded_product(persons, or_zero(rate))


def non_migrant_count(
    persons: ColumnOrName, domestic_rate: ColumnOrName, foreign_rate: ColumnOrName
) -> Column:
    """Return the population remaining after domestic and foreign out-migration, each rounded separately."""
    return (
        column(persons)
        - migrant_count(persons, domestic_rate)
        - migrant_count(persons, foreign_rate)
    )


def arrivals(
    persons: ColumnOrName, domestic_rate: ColumnOrName, foreign_rate: ColumnOrName
) -> Column:
    """Return domestic plus foreign in-migrants. Both rates apply to the existing population."""
    return migrant_count(persons, domestic_rate) + migrant_count(persons, foreign_rate)


def deaths(persons: ColumnOrName, rate: ColumnOrName) -> Column:
    """Return the number of deaths. A null rate defaults to 1, which empties the open-ended top age."""
    return rounded_product(persons, F.coalesce(rate, F.lit(1.0)))


def survivors(persons: ColumnOrName, death_rate: ColumnOrName) -> Column:
    return column(persons) - deaths(persons, death_rate)


def boys(births: ColumnOrName, random_draw: ColumnOrName) -> Column:
    """Return the number of male births. Stochastic rounding with a stored uniform draw keeps small cohorts unbiased."""
    unrounded = column(births) * MALE_BIRTH_SHARE + column(random_draw)
    # A double too large to cast to long is already integer-valued.
    return F.coalesce(unrounded.try_cast("long"), unrounded)


def households(persons: ColumnOrName, householder_rate: ColumnOrName) -> Column:
    """Return the number of households, treating a null householder rate as 0."""
    return rounded_product(persons, or_zero(householder_rate))


def net_migration() -> Column:
    """Return in-migration minus out-migration from the four flow columns, treating nulls as 0."""
    return F.expr(
        "coalesce(mig_din, 0) + coalesce(mig_fin, 0) - coalesce(mig_dout, 0) - coalesce(mig_fout, 0)"
    )
