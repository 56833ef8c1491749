"""Estimation of per-person event rates from counts using credibility weighting.

A group's rate blends its observed rate with that of its parent group; the more events are expected
in the group, the more weight its own experience gets. Unseen groups fall back to the parent rate.
The model is built from exact sums, so training takes only a few partial aggregations and does not
depend on how the rows are partitioned.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.domain import FIRST_YEAR, LAST_YEAR
from cohortcast.functions.arithmetic import or_zero, clamp_probability
from cohortcast.sources.workspace import materialize

# Expected event count at which a group's own experience gets 50% weight.
PRIOR_EVENTS = 10.0
# Beyond the training period, each year's trend increment is this fraction of the previous year's.
TREND_DAMPING = 0.8


def predict_held_out(
    examples: DataFrame,
    levels: Sequence[Sequence[str]],
    factors: Sequence[Sequence[str]] = (),
    year: str | None = None,
) -> DataFrame:
    """Train on the examples that are not ``held_out`` and return the rest with a ``predicted`` column.

    Each example has a positive ``exposure`` and an ``actual`` event count. ``levels`` lists the rate
    groupings from coarsest to finest. Each grouping in ``factors`` then gets a multiplier fitted to the
    residuals. If a ``year`` column is given, a damped trend is fitted to the remaining residuals.
    """
    groupings = [*levels, *factors, [year] if year else []]
    features = list(dict.fromkeys(name for grouping in groupings for name in grouping))
    training = materialize(
        _aggregate_totals(examples.where(~F.col("held_out")), features), "training"
    )
    global_rate = F.lit(
        training.agg(F.try_divide(F.sum("actual"), F.sum("exposure"))).first()[0] or 0.0
    )

    def with_rate(
        df: DataFrame, fitted_factors: Sequence[tuple[Sequence[str], DataFrame]]
    ) -> DataFrame:
        df = df.withColumn("rate", global_rate)
        for level in levels:
            totals = _aggregate_totals(training, level).withColumnsRenamed(
                {"actual": "events", "exposure": "persons_seen"}
            )
            expected = F.col("persons_seen") * F.col("rate")
            df = df.join(totals, list(level), "left").withColumn(
                "rate", _posterior_rate(expected)
            )
            df = df.drop("events", "persons_seen")
        for grouping, totals in fitted_factors:
            df = df.join(totals, list(grouping), "left").withColumn(
                "rate", _posterior_rate(F.col("expected"))
            )
            df = df.drop("events", "expected")
        return df

    def aggregate_experience(grouping: Sequence[str]) -> DataFrame:
        expected = F.sum(
            (F.col("exposure") * F.col("rate")).cast("decimal(28, 6)")
        ).cast("double")
        groups = with_rate(training, fitted_factors).groupBy(*grouping)
        return groups.agg(F.sum("actual").alias("events"), expected.alias("expected"))

    fitted_factors: list[tuple[Sequence[str], DataFrame]] = []
    for grouping in factors:
        fitted_factors.append(
            (grouping, materialize(aggregate_experience(grouping), "experience"))
        )

    held_out = with_rate(examples.where("held_out"), fitted_factors)
    if year:
        held_out = held_out.withColumn(
            "rate",
            F.col("rate") * _fit_trend_factor(aggregate_experience([year]), year),
        )
    return held_out.withColumn(
        "predicted", F.col("exposure") * clamp_probability("rate", 0.0)
    )


def _fit_trend_factor(yearly_totals: DataFrame, year: str) -> Column:
    """Return a per-year multiplier from a log-linear fit to actual-to-expected ratios in the model's year range."""
    valid_totals = yearly_totals.where(
        F.col(year).between(FIRST_YEAR, LAST_YEAR) & (F.col("expected") > 0)
    )
    rows = sorted(valid_totals.select(year, "events", "expected").collect())
    if len(rows) < 2:
        return F.lit(1.0)
    years, events, expected = np.array(rows).T
    log_ratios = np.log((events + PRIOR_EVENTS) / (expected + PRIOR_EVENTS))
    slope, intercept = np.polyfit(
        years - years[-1], log_ratios, 1, w=np.sqrt(expected)
    ).tolist()
    horizon = F.greatest(F.col(year), F.lit(rows[0][0])) - float(years[-1])
    damped_horizon = (
        TREND_DAMPING * (1 - F.pow(TREND_DAMPING, horizon)) / (1 - TREND_DAMPING)
    )
    return F.exp(
        intercept + slope * F.when(horizon > 0, damped_horizon).otherwise(horizon)
    )


def _aggregate_totals(examples: DataFrame, grouping: Sequence[str]) -> DataFrame:
    return examples.groupBy(*grouping).agg(
        F.sum("actual").alias("actual"), F.sum("exposure").alias("exposure")
    )


def _posterior_rate(expected: Column) -> Column:
    """Return the posterior mean of a Poisson rate under a gamma prior centred on ``rate``."""
    return (
        F.col("rate")
        * (or_zero("events") + PRIOR_EVENTS)
        / (or_zero(expected) + PRIOR_EVENTS)
    )
