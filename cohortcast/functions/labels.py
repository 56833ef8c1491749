"""Display labels for codes."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortcast.domain import RACES, SEXES

UNKNOWN_LABEL = "None"


def to_sql_literals(codes: Iterable[str]) -> str:
    """Format the library's own codes as comma-separated SQL literals. Values are not escaped."""
    return ", ".join(f"'{code}'" for code in codes)


def lookup(code_column: str, values: Mapping[str, str | int]) -> Column:
    """Map the codes in ``code_column`` to their values; return null for an unknown code."""
    lookup_map = F.map_from_arrays(F.lit(list(values)), F.lit(list(values.values())))
    return F.try_element_at(lookup_map, F.col(code_column))


def race_label() -> Column:
    return F.coalesce(lookup("race_ethn", RACES), F.lit(UNKNOWN_LABEL))


def race_and_sex_label() -> Column:
    """Return a label such as ``Hispanic - Female``, or ``UNKNOWN_LABEL`` if either code is unknown."""
    label = F.concat(lookup("race_ethn", RACES), F.lit(" - "), lookup("sex", SEXES))
    return F.coalesce(label, F.lit(UNKNOWN_LABEL))


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``otherwise`` if none is true."""
    return F.coalesce(
        *[F.when(condition, label) for label, condition in conditions.items()],
        F.lit(otherwise),
    )


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels of all true conditions as an array."""
    return F.array_compact(
        F.array(*[F.when(condition, label) for label, condition in conditions.items()])
    )
