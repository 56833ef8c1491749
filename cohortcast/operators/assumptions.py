"""Resolve each economic scenario's version ids to its assumptions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.domain import NON_WAGE_INCOME, RATE_VERSION, WORK_GROUP
from cohortcast.functions.arithmetic import growth_multiplier
from cohortcast.functions.bands import INCOME_BANDS
from cohortcast.functions.labels import to_sql_literals
from cohortcast.operators.edits import repartition_unless_skewed, latest
from cohortcast.operators.reshape import (
    build_pivot_aggregates,
    stack_columns,
    union_all,
)
from cohortcast.operators.skew import plan_fan_out, prepare_for_skew_join
from cohortcast.sources.inputs import Inputs

YEARLY_RATES = [
    "ur1",
    "wtlh_lh",
    "wh_whlh",
    "jlw",
    "trs_pct",
    "annual_pay_hp",
    "annual_pay_gq",
]
GROWTH_RATES = {"income_multiplier": "aigr", "military_multiplier": "aigrm"}
SCENARIO_YEAR = ["econ_id", "yr"]

# The scenario column that holds each rate type's version id. The two unemployment ids are swapped.
ECON_VERSION_COLUMNS = {
    "lfpr": "lfpr_id",
    "ur1": "ur2_id",
    "ur2": "ur1_id",
    "wtlh_lh": "oc_id",
    "wh_whlh": "ic_id",
    "jlw": "lj_id",
    "sector_share": "ss_id",
    "annual_pay": "sp_id",
    "annual_pay_hp": "mp_id",
    "annual_pay_gq": "mp_id",
    "trs_pct": "trs_id",
    "aigr": "aigr_id",
    "aigrm": "aigrm_id",
}

# The key columns that apply to each rate type; the others are ignored.
ECON_RATE_KEYS = {
    **dict.fromkeys(["lfpr", "ur2"], ["yr", *WORK_GROUP]),
    **dict.fromkeys(["sector_share", "annual_pay"], ["yr", "sector"]),
    **dict.fromkeys(YEARLY_RATES, ["yr"]),
    **dict.fromkeys(["aigr", "aigrm"], []),
}


def current_econ_rates(inputs: Inputs, together: Sequence[str] = ()) -> DataFrame:
    """Return the latest rate per key, with nulls in the key columns that its rate type does not use.

    ``together`` is the subset of the key to repartition by, for downstream aggregations to reuse.
    """
    edits = inputs.edits("econ_rates")
    edits = repartition_unless_skewed(edits, together) if together else edits
    key_columns = []
    for name in ("yr", *WORK_GROUP, "sector"):
        rate_types_sql = to_sql_literals(
            rate_type
            for rate_type, columns in ECON_RATE_KEYS.items()
            if name in columns
        )
        edits = edits.where(
            f"{name} IS NOT NULL OR rate_type NOT IN ({rate_types_sql})"
        )
        key_columns.append(
            F.expr(f"if(rate_type IN ({rate_types_sql}), {name}, NULL) AS {name}")
        )
    return edits.groupBy(*RATE_VERSION, *key_columns).agg(latest("rate"))


class Assumptions:
    """The assumptions of all economic scenarios, as lazy DataFrames keyed by ``econ_id``.

    Most runs may use the same scenario, so every join from the models allows skewed partitions to be split.
    """

    def __init__(self, inputs: Inputs):
        self._inputs = inputs
        self._scenarios = inputs.raw("econ_scenarios")
        versions = stack_columns(
            *RATE_VERSION, ECON_VERSION_COLUMNS | {"income": "inc1_id"}
        )
        shares = inputs.income_shares().where(F.col("age_cat").isin(INCOME_BANDS))
        shares = shares.withColumnRenamed("income_id", "rate_version").withColumn(
            "rate_type", F.lit("income")
        )
        rates = union_all([current_econ_rates(inputs), shares])
        self._copy_to_scenarios = plan_fan_out(
            self._scenarios.select("econ_id", versions), RATE_VERSION
        )
        self._rates = self._copy_to_scenarios(rates)

    def by_work_group(self) -> DataFrame:
        """Return labor force participation (``lfpr``) and unemployment (``ur2``) rates by work group."""
        return self._wide(["lfpr", "ur2"])

    def by_year(self) -> DataFrame:
        """Return each year's target unemployment rate, commuting, job and sales ratios, and military pay."""
        return self._wide(YEARLY_RATES)

    def by_sector(self) -> DataFrame:
        """Return each sector's share and pay. Only sectors with a share record (``listed``) are allocated jobs."""
        return self._wide(["sector_share", "annual_pay"], _has_sector_share())

    def work_group_rates(self) -> DataFrame:
        """Return one row per scenario and year, with the target ``ur1`` and the ``lfpr`` and ``ur2`` maps.

        The maps are keyed by sex and race, then by age band. The hundreds of rates per version and year are
        collected into one row before the fan-out to scenarios.
        """
        version_year = [*RATE_VERSION, "yr"]
        band_rate_columns = {name: name for name in ("lfpr", "ur2")}
        by_band = F.expr(
            "map_from_entries(collect_list(if(age_cat IS NULL, NULL, (age_cat, rate)))) AS by_band"
        )
        by_group = F.expr(
            "map_from_entries(collect_list(((sex, race_ethn), by_band))) AS by_group"
        )
        target_rate = F.max("ur1").alias("ur1")
        return prepare_for_skew_join(
            current_econ_rates(self._inputs, together=RATE_VERSION)
            .where(F.col("rate_type").isin(*band_rate_columns, "ur1"))
            .groupBy(*version_year, "sex", "race_ethn")
            .agg(*_pivot_rate_columns(["ur1"]), by_band)
            .groupBy(*version_year)
            .agg(target_rate, by_group)
            .transform(self._copy_to_scenarios)
            .repartition(*SCENARIO_YEAR)
            .groupBy(*SCENARIO_YEAR)
            .agg(
                target_rate,
                *build_pivot_aggregates(
                    "rate_type", band_rate_columns, "by_group", "first({}, true)"
                ),
            )
        )

    def with_year(self, years: DataFrame, include_income: bool = True) -> DataFrame:
        """Add the assumptions for each row's scenario and year in a single left join; null where there are none.

        Adds the ``by_year`` rates, the growth multipliers, the array of listed ``sectors``, and one array per
        non-wage income type with each age band's mean income and share of recipients.
        If ``include_income`` is false, the income arrays are omitted and the income shares are never shuffled.
        """
        return years.join(
            prepare_for_skew_join(self._packed_years(include_income)),
            SCENARIO_YEAR,
            "left",
        )

    def with_multipliers(self, years: DataFrame) -> DataFrame:
        """Add the cumulative real growth multipliers for non-wage and military income, for any year."""
        growth_rates = prepare_for_skew_join(self._wide(list(GROWTH_RATES.values())))
        return years.join(growth_rates, "econ_id", "left").transform(_with_multipliers)

    def with_income_shares(self, years: DataFrame) -> DataFrame:
        """Expand each row by income type and age band, adding that year's mean income and share of recipients."""
        versions = self._scenarios.select(
            "econ_id", F.col("inc1_id").alias("income_id")
        )
        return years.join(versions, "econ_id").join(
            self._inputs.income_shares(), ["income_id", "yr"]
        )

    def _packed_years(self, include_income: bool) -> DataFrame:
        """Aggregate to one row per scenario and year, in one shuffle as a scenario has only a few thousand values."""
        rate_types = [
            rate_type
            for rate_type, key in ECON_RATE_KEYS.items()
            if "age_cat" not in key
        ]
        share_aggs = [F.max(name).alias(name) for name in ("income", "income_share")]
        sector_sql = "struct(sector, sector_share, annual_pay)"
        band_sql = "struct(age_cat, income, income_share)"
        income_aggs = (
            build_pivot_aggregates(
                "income_type", NON_WAGE_INCOME, band_sql, "sort_array(collect_list({}))"
            )
            if include_income
            else []
        )
        scenario_years = (
            self._rates.where(
                F.col("rate_type").isin(
                    [*rate_types, "income"] if include_income else rate_types
                )
            )
            .repartition("econ_id")
            .groupBy(*SCENARIO_YEAR, "age_cat", "sector", "income_type")
            .agg(*_pivot_rate_columns(rate_types), *share_aggs, _has_sector_share())
            .groupBy(*SCENARIO_YEAR)
            .agg(
                *[
                    F.max(name).alias(name)
                    for name in (*YEARLY_RATES, *GROWTH_RATES.values())
                ],
                F.expr(
                    f"sort_array(collect_list(if(listed, {sector_sql}, NULL))) AS sectors"
                ),
                *income_aggs,
            )
            .withColumns(
                {
                    name: F.max(name).over(Window.partitionBy("econ_id"))
                    for name in GROWTH_RATES.values()
                }
            )
        )
        return _with_multipliers(scenario_years).where("yr IS NOT NULL")

    def _wide(self, rate_types: Sequence[str], *extra_aggs: Column) -> DataFrame:
        return (
            self._rates.where(F.col("rate_type").isin(*rate_types))
            .groupBy("econ_id", *ECON_RATE_KEYS[rate_types[0]])
            .agg(*_pivot_rate_columns(rate_types), *extra_aggs)
        )


def _pivot_rate_columns(rate_types: Sequence[str]) -> list[Column]:
    return build_pivot_aggregates(
        "rate_type", {rate_type: rate_type for rate_type in rate_types}, "rate"
    )


def _has_sector_share() -> Column:
    return F.expr("bool_or(rate_type = 'sector_share') AS listed")


def _with_multipliers(years: DataFrame) -> DataFrame:
    multipliers = {name: growth_multiplier(rate) for name, rate in GROWTH_RATES.items()}
    return years.withColumns(multipliers).drop(*GROWTH_RATES.values())
