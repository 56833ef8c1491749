"""Shared rounding and null handling, so that all jobs produce identical counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortcast.domain import GROWTH_BASE_YEAR, MAX_PERSONS

# A Column, a column name or a SQL expression string.
ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name or SQL expression to a Column; return a Column unchanged."""
    return F.expr(value) if isinstance(value, str) else value


def or_zero(value: ColumnOrName) -> Column:
    return (
        F.expr(f"coalesce({value}, 0)")
        if isinstance(value, str)
        else F.coalesce(value, F.lit(0))
    )


def total(value: ColumnOrName) -> Column:
    """Sum ``value``, returning 0 instead of null for empty or all-null input."""
    return or_zero(f"sum({value})" if isinstance(value, str) else F.sum(value))


def rounded_product(quantity: ColumnOrName, rate: ColumnOrName) -> Column:
    """Return ``quantity * rate`` rounded half to even, as a double."""
    return F.rint(column(quantity) * column(rate))


def headcount(persons: ColumnOrName, rate: ColumnOrName) -> Column:
    """Return ``persons * rate`` rounded half to even, as a long; null if either is null."""
    return rounded_product(persons, rate).cast("long")


def to_count_or_null(persons: str) -> Column:
    """Cast a count from double to long, or return null if its magnitude reaches ``MAX_PERSONS``."""
    return F.expr(f"if(abs({persons}) < {MAX_PERSONS}, bigint({persons}), NULL)")


def has_overflowed(*counts: str) -> Column:
    """Check whether the magnitude of any count reaches ``MAX_PERSONS``."""
    return F.expr(
        f"greatest(0D, {', '.join(f'abs({count})' for count in counts)}) >= {MAX_PERSONS}"
    )


def sum_projected(value: ColumnOrName) -> Column:
    """Sum projected cells, treating nulls as 0. Return null if any cell has ``overflowed`` or the sum overflows."""
    return F.when(~F.bool_or("overflowed"), F.try_sum(or_zero(value)))


def clamp_probability(rate: ColumnOrName, default: float) -> Column:
    """Clamp a rate to [0, 1], using ``default`` for null."""
    return F.least(F.greatest(F.coalesce(rate, F.lit(default)), F.lit(0.0)), F.lit(1.0))


def growth_multiplier(yearly_growth: str, base_year: int = GROWTH_BASE_YEAR) -> Column:
    """Return simple (not compound) real growth from the base year to ``yr``; 0 at or before the base year."""
    return F.expr(f"if(yr > {base_year}, {yearly_growth} * (yr - {base_year}), 0)")
