"""Life tables and mortality models. Each group is one schedule or surface of death rates."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.domain import MALE_BIRTH_SHARE, COHORT, FIRST_YEAR, LAST_YEAR, TOP_AGE
from cohortcast.functions.arithmetic import clamp_probability
from cohortcast.functions.arrays import array_sum, let

SCHEDULE_KEY = ["rate_version", "yr", "race_ethn", "sex"]
SURFACE_KEY = ["rate_version", "race_ethn", "sex"]

MIN_YEARS = 3
MIN_SURFACE_AGES = 2
OLD_AGE = 70
MIN_OLD_AGE_POINTS = 10
NEWTON_STEPS = 40
NEWTON_TOLERANCE = 1e-14


def _is_single_age() -> Column:
    return F.col("age").between(0, TOP_AGE - 1)


def _has_log_rate() -> Column:
    return (F.col("rate") > 0) & F.col("yr").between(FIRST_YEAR, LAST_YEAR)


def life_tables(death_rates: DataFrame) -> DataFrame:
    """Compute survivorship and life expectancy at every age for each schedule with an infant death rate."""
    by_age = Window.partitionBy(*SCHEDULE_KEY).orderBy("age")
    by_age_desc = Window.partitionBy(*SCHEDULE_KEY).orderBy(F.desc("age"))
    death_prob = F.col("death_chance")
    survival_prob = F.product(1 - death_prob).over(
        by_age.rowsBetween(Window.unboundedPreceding, -1)
    )
    person_years = F.sum(F.col("alive") * (1 - death_prob / 2)).over(
        by_age_desc.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        death_rates.where(_is_single_age())
        .groupBy(*SCHEDULE_KEY)
        .agg(F.map_from_entries(F.collect_list(F.struct("age", "rate"))).alias("rates"))
        .where(F.try_element_at("rates", F.lit(0)).isNotNull())
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(TOP_AGE))))
        .select(
            *SCHEDULE_KEY,
            "age",
            clamp_probability(F.try_element_at("rates", F.col("age")), 1.0).alias(
                "death_chance"
            ),
        )
        .withColumn("alive", F.coalesce(survival_prob, F.lit(1.0)))
        .withColumn("life_expectancy", F.try_divide(person_years, "alive"))
    )


def stable_growth(female_rates: DataFrame, schedule_key: Sequence[str]) -> DataFrame:
    """Compute each schedule's net reproduction rate and solve its Euler-Lotka equation."""
    younger_ages = (
        Window.partitionBy(*schedule_key)
        .orderBy("age")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    survival_prob = F.coalesce(
        F.product(1 - clamp_probability("death_rate", 1.0)).over(younger_ages),
        F.lit(1.0),
    )
    # Survivorship is null after a missing age, so all later ages are excluded.
    survivorship = F.when(
        F.count("*").over(younger_ages) == F.col("age"), survival_prob
    )
    births = F.struct(
        (F.col("age") + 1).alias("after"), F.log("daughters").alias("log_daughters")
    )
    return (
        female_rates.where(_is_single_age())
        .withColumn(
            "daughters",
            (1 - MALE_BIRTH_SHARE)
            * clamp_probability("birth_rate", 0.0)
            * survivorship,
        )
        .where(F.col("daughters") > 0)
        .groupBy(*schedule_key)
        .agg(
            F.sum("daughters").alias("net_reproduction"),
            F.collect_list(births).alias("births"),
        )
        .select(
            *schedule_key,
            "net_reproduction",
            F.exp(_solve_growth_rate(F.col("births"))).alias("growth_factor"),
        )
    )


def _solve_growth_rate(births: Column) -> Column:
    """Solve ``ln(sum(daughters * exp(-r * after))) = 0`` for r by Newton's method.

    The left side is convex and decreasing. The initial estimate makes the largest term 1 and lies
    below the root, so the estimates increase towards the root and no term can overflow. The query
    fails if the solver has not converged after ``NEWTON_STEPS`` iterations.
    """

    def newton_step(rate: Column) -> Column:
        def discount(birth: Column) -> Column:
            return F.exp(birth["log_daughters"] - rate * birth["after"])

        slope = array_sum(
            births, lambda birth: birth["after"] * discount(birth), "double"
        )
        step = let(
            array_sum(births, discount, "double"),
            lambda total: F.log(total) * total / slope,
        )
        return let(
            step,
            lambda change: F.struct(
                (rate + change).alias("rate"), change.alias("change")
            ),
        )

    initial_rate = F.array_max(
        F.transform(births, lambda birth: birth["log_daughters"] / birth["after"])
    )
    convergence_error = F.raise_error(
        f"a growth rate did not settle in {NEWTON_STEPS} steps"
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(NEWTON_STEPS)),
        F.struct(initial_rate.alias("rate"), F.lit(1.0).alias("change")),
        lambda acc, _: F.when(
            acc["change"] > NEWTON_TOLERANCE, newton_step(acc["rate"])
        ).otherwise(acc),
        lambda acc: F.when(acc["change"] <= NEWTON_TOLERANCE, acc["rate"]).otherwise(
            convergence_error
        ),
    )


def fit_trends(death_rates: DataFrame) -> DataFrame:
    """Fit a log-linear trend to each cohort's rates and extrapolate it to the model's last year."""
    log_rate = F.log("rate")
    year_offset = F.col("yr") - LAST_YEAR
    return (
        death_rates.where(_has_log_rate())
        .groupBy("rate_version", *COHORT)
        .agg(
            F.count("*").alias("year_count"),
            F.exp(F.regr_slope(log_rate, year_offset)).alias("yearly_factor"),
            F.least(F.exp(F.regr_intercept(log_rate, year_offset)), F.lit(1.0)).alias(
                f"rate_{LAST_YEAR}"
            ),
        )
        .where(F.col("year_count") >= MIN_YEARS)
    )


def fit_old_ages(death_rates: DataFrame) -> DataFrame:
    """Fit a logistic (Kannisto) curve to each schedule's old ages and extrapolate it to the top age."""
    rate = F.col("rate")
    log_odds = F.log(rate / (1 - rate))
    age_offset = F.col("age") - TOP_AGE
    return (
        death_rates.where(
            F.col("age").between(OLD_AGE, TOP_AGE - 1) & (rate > 0) & (rate < 1)
        )
        .groupBy(*SCHEDULE_KEY)
        .agg(
            F.count("*").alias("age_count"),
            F.exp(F.regr_slope(log_odds, age_offset)).alias("odds_factor"),
            (1 / (1 + F.exp(-F.regr_intercept(log_odds, age_offset)))).alias(
                f"rate_{TOP_AGE}"
            ),
        )
        .where(F.col("age_count") >= MIN_OLD_AGE_POINTS)
    )


def fit_lee_carter(death_rates: DataFrame) -> DataFrame:
    """Fit the Lee-Carter model to each surface: a matrix of at most 101 ages by 40 years."""
    schema = "rate_version bigint, race_ethn string, sex string, age int, yr int, age_level double, fitted_rate double"
    rates = death_rates.where(_has_log_rate() & _is_single_age()).select(
        *SURFACE_KEY, "age", "yr", "rate"
    )
    return rates.groupBy(*SURFACE_KEY).applyInPandas(_fit_surface, schema)


def _fit_surface(rates: pd.DataFrame) -> pd.DataFrame:
    """Fit log rates as the per-age mean plus the leading singular component of the residuals."""
    num_years = rates["yr"].nunique()
    has_all_years = np.bincount(rates["age"]) == num_years
    if num_years < MIN_YEARS or has_all_years.sum() < MIN_SURFACE_AGES:
        return pd.DataFrame()
    complete_rates = rates[has_all_years[rates["age"]]].sort_values(["age", "yr"])
    log_rates = np.log(complete_rates.pop("rate").to_numpy()).reshape(-1, num_years)
    age_level = log_rates.mean(axis=1, keepdims=True)
    loadings, singular_values, period_indexes = np.linalg.svd(
        log_rates - age_level, full_matrices=False
    )
    fitted = age_level + singular_values[0] * np.outer(
        loadings[:, 0], period_indexes[0]
    )
    return complete_rates.assign(
        age_level=np.repeat(age_level, num_years), fitted_rate=np.exp(fitted).ravel()
    )
