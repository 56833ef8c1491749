"""Validation rules for input rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.domain import (
    BASE_REGION,
    FIRST_YEAR,
    LAST_YEAR,
    MIGRATION_RATES,
    MILITARY_FAMILY_CODES,
    RACES,
    RATE_KEY,
    RESIDENCE_TYPES,
    SEXES,
    TOP_AGE,
)
from cohortcast.functions.labels import all_matching_labels, first_matching_label
from cohortcast.operators.edits import get_current_and_null_key_rows, has_complete_key
from cohortcast.operators.rates import normalize_migration_keys

ACCEPTED = "ok"


def _has_valid_cohort_codes(race_col: str) -> Column:
    return F.col(race_col).isin(*RACES) & F.col("sex").isin(*SEXES)


def _has_invalid_age() -> Column:
    return ~F.col("age").between(0, TOP_AGE)


def with_base_status(df: DataFrame) -> DataFrame:
    """Deduplicate base population rows, adding the number of ``copies`` and a validation ``status``."""
    key = [*BASE_REGION, "age", "r", "sex", "gq_type", "mildep"]
    df = df.fillna({"mildep": "N"})
    revised_keys = (
        df.groupBy(*key)
        .agg(
            F.min("row_id").alias("first_row_id"), F.max("row_id").alias("last_row_id")
        )
        .where("first_row_id < last_row_id")
    )
    has_valid_cell_codes = F.col("gq_type").isin(RESIDENCE_TYPES) & F.col(
        "mildep"
    ).isin(MILITARY_FAMILY_CODES)
    rules = {
        "null_key": ~has_complete_key(key),
        "superseded": F.col("row_id") < F.col("last_row_id"),
        "bad_code": ~(_has_valid_cohort_codes("r") & has_valid_cell_codes),
        "bad_age": _has_invalid_age(),
        "bad_count": F.expr(
            """
            persons IS NULL OR persons < 0
            OR households NOT BETWEEN 0 AND persons OR not_mil NOT BETWEEN 0 AND persons"""
        ),
    }
    return (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("copies"))
        .join(revised_keys, key, "left")
        .select(
            *df.columns, "copies", first_matching_label(rules, ACCEPTED).alias("status")
        )
    )


def rate_key_rules() -> dict[str, Column]:
    """Return rules that flag non-null rate keys outside the model's cohorts or years."""
    return {
        "bad_code": ~_has_valid_cohort_codes("race_ethn"),
        "bad_age": _has_invalid_age(),
        "bad_year": ~F.col("yr").between(FIRST_YEAR - 1, LAST_YEAR),
    }


def rate_problems(migration_rates: DataFrame, cohort_rates: DataFrame) -> DataFrame:
    """Validate current and null-key rate rows, returning one row per ``problem`` with the rate's key and values."""
    normalized_migration = normalize_migration_keys(
        migration_rates.withColumnRenamed("race", "race_ethn")
    )
    outflow_rules = {"outflow_above_one": F.col("dout") + F.col("fout") > 1}
    return _find_rate_violations(
        "migration_rates", normalized_migration, MIGRATION_RATES, outflow_rules
    ).unionByName(
        _find_rate_violations("cohort_rates", cohort_rates, ["rate"], {}),
        allowMissingColumns=True,
    )


def _find_rate_violations(
    table_name: str,
    edits: DataFrame,
    rate_cols: list[str],
    extra_rules: dict[str, Column],
) -> DataFrame:
    """Find the rule violations in one rate table. Rows with an incomplete key are reported only as ``null_key``."""
    rules = {
        **rate_key_rules(),
        "null_rate": ~has_complete_key(rate_cols),
        "out_of_range": F.expr(
            " OR ".join(f"{rate_col} NOT BETWEEN 0 AND 1" for rate_col in rate_cols)
        ),
        **extra_rules,
    }
    violations = F.when(
        has_complete_key(RATE_KEY), all_matching_labels(rules)
    ).otherwise(F.lit(["null_key"]))
    return get_current_and_null_key_rows(edits, RATE_KEY, rate_cols).select(
        F.lit(table_name).alias("table_name"),
        "row_id",
        F.explode(violations).alias("problem"),
        *RATE_KEY,
        *rate_cols,
    )
