"""Year-to-year volatility of fertility, mortality and migration, estimated from observed regional counts."""

import math
from dataclasses import replace
from statistics import NormalDist, linear_regression

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.models.paths import Uncertainty

MAX_LAG_YEARS = 4
# Median absolute deviation of the standard normal distribution. Medians are robust to miscounted years.
NORMAL_MAD = NormalDist().inv_cdf(0.75)


def estimate_uncertainty(counts: DataFrame, migration_rates: DataFrame) -> Uncertainty:
    """Estimate the standard deviations of the yearly shocks from observed changes in crude rates.

    Shocks to birth and death rates are permanent, so the variance of a change grows linearly with the lag,
    while measurement error adds a constant. The shock variance is therefore the slope of variance against lag.
    The migration shock is derived from the one-year change in net migration, relative to the median one-way rate.
    Parameters that cannot be estimated from the counts keep their defaults.
    """
    defaults = Uncertainty()
    components = ["fertility", "mortality", "migration"]
    rate_exprs = [
        "ln(births / population)",
        "ln(deaths / population)",
        "net_migration / population",
    ]
    rates = (
        counts.where("population > 0")
        .selectExpr("region_id", "bigint(yr)", *rate_exprs)
        .toDF("region_id", "yr", *components)
    )
    rates_by_lag = rates.withColumn(
        "span", F.explode(F.sequence(F.lit(1), F.lit(MAX_LAG_YEARS)))
    )
    changes = (
        rates_by_lag.withColumn("yr", F.expr("yr + span"))
        .alias("then")
        .join(rates.alias("now"), ["region_id", "yr"])
    )
    median_abs_changes = [
        F.expr(f"percentile_approx(abs(now.{name} - then.{name}), 0.5) AS {name}")
        for name in components
    ]
    by_lag = sorted(changes.groupBy("span").agg(*median_abs_changes).collect())
    variances = {
        name: {row.span: (row[name] / NORMAL_MAD) ** 2 for row in by_lag if row[name]}
        for name in components
    }

    shocks = {}
    for name in ("fertility", "mortality"):
        if (
            len(variances[name]) > 1
            and (slope := linear_regression(*zip(*variances[name].items())).slope) > 0
        ):
            shocks[name] = math.sqrt(slope)
    one_way_rate = migration_rates.selectExpr(
        "percentile_approx((din + fin + dout + fout) / 2, 0.5)"
    ).first()[0]
    if one_way_rate and 1 in variances["migration"]:
        shocks["migration"] = math.sqrt(
            variances["migration"][1] * (1 + defaults.migration_persistence)
        ) / (2 * one_way_rate)
    # The estimates are only accurate to two significant digits, and rounding hides noise from the approximate medians.
    return replace(
        defaults, **{name: float(f"{abs(shock):.2g}") for name, shock in shocks.items()}
    )
