"""Model migration schedules based on Rogers and Castro (1981).

A schedule is the sum of a constant, a childhood curve that declines with age, a skewed early-career
peak and a skewed retirement peak. Spark collects each schedule's ages (at most 101) into one row, and
each task fits a batch of schedules at once with damped Gauss-Newton steps. Residuals are measured on a
log scale under a Cauchy loss, so a rate mistakenly entered as a percentage does not distort the fit.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.domain import MIGRATION_RATES, TOP_AGE
from cohortcast.functions.arrays import let
from cohortcast.functions.labels import first_matching_label

SCHEDULE_KEY = ["migration_rate_id", "yr", "race_ethn", "sex", "flow"]

# Each parameter's initial value, lower bound and upper bound. Heights are relative to the median positive rate.
PARAMETERS = {
    "constant": (0.3, 1e-4, 10.0),
    "child_height": (1.0, 1e-4, 100.0),
    "child_descent": (0.1, 0.02, 0.5),
    "career_height": (4.0, 1e-4, 500.0),
    "career_age": (21.0, 14.0, 36.0),
    "career_descent": (0.1, 0.02, 0.6),
    "career_ascent": (0.35, 0.05, 1.5),
    "retirement_height": (0.5, 1e-4, 100.0),
    "retirement_age": (64.0, 54.0, 76.0),
    "retirement_descent": (0.25, 0.05, 1.0),
    "retirement_ascent": (0.25, 0.1, 1.0),
}
FIT_METRICS = ["status", "converged", "median_error", "outliers"]

# With fewer valid ages than this, shape parameters keep their initial values and only the heights are fitted.
MIN_AGES_FOR_SHAPE_FIT = 20
# A fit has converged when its gradient is within tolerance, or when even the smallest step fails to reduce the loss.
GRADIENT_TOLERANCE = 3e-4
MAX_DAMPING = 1e9
MOST_STEPS = 5_000
SCHEDULES_PER_BATCH = 512
# Added to rates before taking logs so that zeros can be fitted. Relative to the median positive rate.
LOG_OFFSET = 0.05
# Log residuals above which a rate is downweighted and counted as an outlier, respectively.
ERROR_SCALE = 0.25
OUTLIER_THRESHOLD = 1.0

_AGES = np.arange(TOP_AGE, dtype=float)
_IS_HEIGHT = np.array(
    [name == "constant" or name.endswith("_height") for name in PARAMETERS]
)


def fit_schedules(migration_rates: DataFrame) -> DataFrame:
    """Return one row per schedule with its fitted parameters and fit metrics.

    Valid rates are non-negative rates at ages 0 to 100. Their count determines the ``status``: ``full``,
    ``heights_only`` or ``no_rates`` (null fit). ``converged`` is false if the fit needs more than ``MOST_STEPS``
    iterations. ``rates`` and ``fitted`` are indexed by age. ``median_error`` is the median relative error between
    them, and ``outliers`` counts the rates that are off by a factor of e or more.
    """
    key = SCHEDULE_KEY[:-1]
    ages = F.sequence(F.lit(0), F.lit(TOP_AGE - 1))
    entry = F.when(
        F.col("age").between(0, TOP_AGE - 1),
        F.struct("age", F.struct(*MIGRATION_RATES)),
    )
    rates_by_age = F.map_from_entries(F.collect_list(entry))
    status_conditions = {
        "no_rates": F.col("age_count") == 0,
        "heights_only": F.col("age_count") < MIN_AGES_FOR_SHAPE_FIT,
    }
    schedules = (
        migration_rates.groupBy(*key)
        .agg(
            let(
                rates_by_age,
                lambda rates: F.transform(
                    ages, lambda age: F.try_element_at(rates, age)
                ),
            ).alias("ages")
        )
        .select(*key, *[f"ages.{flow}" for flow in MIGRATION_RATES])
        .unpivot(key, MIGRATION_RATES, "flow", "rates")
        .withColumn(
            "age_count", F.array_size(F.filter("rates", lambda rate: rate >= 0))
        )
        .withColumn("status", first_matching_label(status_conditions, "full"))
    )
    fields = [f"{name} {dtype}" for name, dtype in schedules.dtypes] + [
        f"{name} double" for name in PARAMETERS
    ]
    schema = ", ".join(
        [
            *fields,
            "converged boolean",
            "median_error double",
            "outliers int",
            "fitted array<double>",
        ]
    )
    fits = schedules.mapInPandas(_fit_batches, schema)
    fit_columns = fits.drop(*schedules.columns).columns
    return fits.withColumns(
        {name: F.when(F.col("age_count") > 0, F.col(name)) for name in fit_columns}
    )


def peak_age(peak: str) -> Column:
    """Return the age at which the ``career`` or ``retirement`` component reaches its maximum."""
    ascent = F.col(f"{peak}_ascent")
    return F.col(f"{peak}_age") + F.log(ascent / F.col(f"{peak}_descent")) / ascent


def _fit_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), SCHEDULES_PER_BATCH):
            yield _fit_batch(batch.iloc[start : start + SCHEDULES_PER_BATCH])


def _fit_batch(schedules: pd.DataFrame) -> pd.DataFrame:
    """Normalize each schedule by its median positive rate, fit it and rescale the fitted curve."""
    rates = np.stack(schedules["rates"]).astype(float)
    is_valid = rates >= 0
    median_rate = np.ma.median(np.ma.masked_where(~(rates > 0), rates), axis=1).filled(
        0.0
    )[:, None]
    observed = np.log(
        np.where(is_valid, rates, 0.0) / np.where(median_rate > 0, median_rate, 1.0)
        + LOG_OFFSET
    )

    # An all-zero schedule is rescaled by a median rate of 0, so any parameters fit it exactly.
    is_adjustable = (median_rate > 0) & (
        _IS_HEIGHT | (schedules["status"] == "full").to_numpy()[:, None]
    )
    log_params, converged = _minimize(observed, is_valid, is_adjustable)
    parameters = np.exp(log_params)
    curves, _ = _evaluate_curves_and_jacobian(parameters)
    errors = np.ma.masked_where(
        ~is_valid, np.abs(np.log(curves + LOG_OFFSET) - observed)
    )
    return schedules.assign(
        **dict(
            zip(
                PARAMETERS, np.where(_IS_HEIGHT, parameters * median_rate, parameters).T
            )
        ),
        converged=converged,
        median_error=np.expm1(np.ma.median(errors, axis=1).filled(0.0)),
        outliers=(errors.filled(0.0) >= OUTLIER_THRESHOLD).sum(axis=1),
        fitted=list(curves * median_rate),
    )


def _evaluate_curves_and_jacobian(
    parameters: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the curves by age and their Jacobian with respect to the log parameters."""
    constant, child_height, child_descent, *peaks = parameters.T[:, :, None]
    childhood = child_height * np.exp(-child_descent * _AGES)
    curves = constant + childhood
    partials = [
        np.broadcast_to(constant, curves.shape),
        childhood,
        -child_descent * _AGES * childhood,
    ]
    for height, age, descent, ascent in (peaks[:4], peaks[4:]):
        offset = _AGES - age
        rise = np.exp(-ascent * offset)
        peak = height * np.exp(np.maximum(-descent * offset - rise, -50.0))
        curves = curves + peak
        partials += [
            peak,
            peak * age * (descent - ascent * rise),
            -peak * descent * offset,
            peak * ascent * offset * rise,
        ]
    return curves, np.stack(partials, axis=1)


def _minimize(
    observed: np.ndarray, is_valid: np.ndarray, is_adjustable: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run bounded Levenberg-Marquardt and return each schedule's log parameters and convergence flag.

    Only parameters flagged in ``is_adjustable`` are updated. Converged schedules are skipped in later iterations.
    """
    initial, lower, upper = np.log(list(PARAMETERS.values())).T
    identity = np.eye(len(PARAMETERS))

    def evaluate_objective(
        log_params: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        curves, jacobian = _evaluate_curves_and_jacobian(np.exp(log_params))
        residuals = np.log(curves + LOG_OFFSET) - observed[rows]
        cauchy_term = 1 + (residuals / ERROR_SCALE) ** 2
        sqrt_weights = np.sqrt(is_valid[rows] / cauchy_term)
        jacobian *= (sqrt_weights / (curves + LOG_OFFSET))[:, None, :]
        gradient = (jacobian @ (sqrt_weights * residuals)[:, :, None])[:, :, 0]
        is_free = is_adjustable[rows] & ~(
            ((log_params <= lower) & (gradient > 0))
            | ((log_params >= upper) & (gradient < 0))
        )
        jacobian *= is_free[:, :, None]
        return (
            (is_valid[rows] * np.log(cauchy_term)).sum(axis=1),
            gradient * is_free,
            jacobian @ jacobian.transpose(0, 2, 1),
        )

    active = np.arange(len(observed))
    damping = np.ones(len(observed))
    log_params = np.tile(initial, (len(observed), 1))
    loss, gradient, hessian = evaluate_objective(log_params, active)
    for _ in range(MOST_STEPS):
        system = hessian[active] + damping[active, None, None] * identity
        trial = np.clip(
            log_params[active]
            - np.linalg.solve(system, gradient[active, :, None])[:, :, 0],
            lower,
            upper,
        )
        trial_result = evaluate_objective(trial, active)
        improved = trial_result[0] < loss[active]
        for current, proposed in zip(
            (log_params, loss, gradient, hessian), (trial, *trial_result)
        ):
            current[active[improved]] = proposed[improved]
        damping[active] = np.maximum(
            damping[active] * np.where(improved, 0.3, 4.0), 1e-6
        )
        converged = (np.abs(gradient).max(axis=1) <= GRADIENT_TOLERANCE) | (
            damping >= MAX_DAMPING
        )
        active = np.flatnonzero(~converged)
        if not len(active):
            break
    return log_params, converged
