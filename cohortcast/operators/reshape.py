"""Helpers for reshaping DataFrames between long and wide formats."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def build_pivot_aggregates(
    pivot_expr: str,
    aliases: Mapping[str, str],
    value_expr: str,
    agg_template: str = "max({})",
) -> list[Column]:
    """Build aggregates that pivot ``value_expr`` into one column per entry in ``aliases``.

    The arguments are SQL fragments. Unlike ``pivot``, this needs one aggregation instead of two and
    can be combined with other aggregates.
    """
    conditional_exprs = {
        name: f"if({pivot_expr} = '{key}', {value_expr}, NULL)"
        for key, name in aliases.items()
    }
    return [
        F.expr(f"{agg_template.format(expr)} AS {name}")
        for name, expr in conditional_exprs.items()
    ]


def stack_columns(label_col: str, value_col: str, values: Mapping[str, str]) -> Column:
    """Build a generator that emits one row per entry, with its key in ``label_col`` and SQL value in ``value_col``."""
    entries = ", ".join(
        f"struct('{key}' AS {label_col}, {value} AS {value_col})"
        for key, value in values.items()
    )
    return F.expr(f"inline(array({entries}))")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def unpivot_measures(wide_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Unpivot all non-key columns into ``measure_name`` and ``amount``, keeping null values."""
    return wide_df.unpivot(list(key), None, "measure_name", "amount")
