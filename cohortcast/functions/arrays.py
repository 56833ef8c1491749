"""Helpers for Spark's higher-order array functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortcast.functions.arithmetic import ColumnOrName, column, or_zero


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once; inside a lambda Spark would re-evaluate it on each use.

    Uses ``aggregate`` over an empty array because, unlike ``transform``, it does not deep-copy its result.
    """
    return F.aggregate(F.array(), value, lambda acc, _: acc, lambda acc: body(acc))


def array_sum(
    items: ColumnOrName,
    map_fn: Callable[[Column], Column] = column,
    kind: str = "long",
    if_empty: int | None = 0,
) -> Column:
    """Sum an array's elements in order, optionally applying ``map_fn`` to each. Nulls are skipped."""

    def add(acc: Column, item: Column) -> Column:
        return F.coalesce(
            map_fn(item) + (or_zero(acc) if if_empty is None else acc), acc
        )

    return F.aggregate(items, F.lit(if_empty).cast(kind), add)


def add_arrays(one: Column, other: Column) -> Column:
    """Return the element-wise sum of two arrays."""
    return F.zip_with(one, other, lambda x, y: x + y)
