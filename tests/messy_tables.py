"""Small synthetic input tables with frequent data quality issues of every kind.

Unlike in real feeds, the nonstandard codes and ages have their own rates, so they are included in forecasts.
"""

from itertools import product
from pathlib import Path
from random import Random

from cohortcast.domain import (
    MIGRATION_FLOWS,
    MIGRATION_RATES,
    NON_WAGE_INCOME,
    UNEARNED_INCOME,
)
from cohortcast.operators.stored_runs import TREND_MEASURES
from cohortcast.plans.comparisons import EMPLOYMENT_COMPARISON_MEASURES
from tests.tables import Row, InputTablesBuilder, timestamp_at_minute

AGES = [-2, -1, 0, 1, 2, 20, 21, 22, 65, 99, 100, 101, 102, 999]
RACES = ["H", "W", " w"]
SEXES = ["F", "M", "f"]
COHORTS = list(product(AGES, RACES, SEXES))
# Probability that a cohort has a cell for each (residence type, family status) pair.
CELL_TYPE_PROBABILITIES = {
    ("HHP", "N"): 0.85,
    ("HHP", "Y"): 0.4,
    ("INS", "N"): 0.4,
    ("OTH", "Y"): 0.2,
    ("MIL", "N"): 0.2,
    ("MIL", "Y"): 0.2,
    ("COL", "N"): 0.1,
    ("HHP", "n"): 0.1,
    ("", "N"): 0.1,
}
YEARS = range(2013, 2017)
REGIONS = [1, 2, 2**40]
# Upper bound of the normal range for each rate type.
COHORT_RATES = {"BIRTH": 0.1, "DEATH": 0.15, "HOUSEHOLDER": 0.6, "INS": 0.1, "OTH": 0.1}
COHORT_RATES |= dict.fromkeys(["DIN", "DOUT", "FIN", "FOUT"], 0.05)
YEARLY_RATES = {
    "ur1": 0.1,
    "wtlh_lh": 0.2,
    "wh_whlh": 1.3,
    "jlw": 1.2,
    "trs_pct": 0.4,
    "aigr": 0.03,
    "aigrm": 0.02,
}
YEARLY_RATES |= {"annual_pay_hp": 60_000, "annual_pay_gq": 30_000}
MINUTES_PER_YEAR = 365 * 24 * 60

NON_NULL_COLUMNS = {
    *[
        "row_id",
        "loaded_at",
        "region_id",
        "run_id",
        "publisher",
        "rate_type",
        "rate_version",
    ],
    *["base_population_id", "migration_rate_id", "income_id"],
}


def generate_messy_tables(folder: Path, seed: int = 0) -> InputTablesBuilder:
    tables = InputTablesBuilder(folder)
    random = Random(seed)
    for add_rows in (
        _add_scenarios,
        _add_populations,
        _add_demographic_rates,
        _add_economic_rates,
        _add_external_figures,
    ):
        add_rows(tables, random)
    for table, rows in tables.rows.items():
        if "row_id" in rows[0]:
            _inject_dirty_rows(tables, table, random)
    return tables


def _add_scenarios(tables: InputTablesBuilder, random: Random) -> None:
    scenarios = [
        {"start_yr": None},
        {},
        {
            "start_yr": 2014,
            "end_yr": 2015,
            "base_population_id": 2,
            "death_rate_id": 2,
            "legacy_rate_id": 2,
        },
        {
            "start_yr": 2016,
            "end_yr": 2018,
            "migration_rate_id": 2,
            "birth_rate_id": None,
            "legacy_rate_id": None,
        },
        {
            "end_yr": 2013,
            "migration_rate_id": 9,
            "householder_rate_id": None,
            "desc_short": " Ünchecked ",
        },
        {"base_population_id": 9},
        {"end_yr": 2012},
        {"end_yr": 9999, "base_population_id": 2},
    ]
    for dem_id, overrides in enumerate(scenarios):
        tables.add(
            "dem_scenarios",
            **{"dem_id": dem_id, "start_yr": 2013, "end_yr": 2016, "desc_short": ""}
            | overrides,
        )
    tables.add("econ_scenarios")
    tables.add(
        "econ_scenarios", econ_id=2, ur1_id=2, ss_id=2, inc1_id=2, mp_id=2, aigr_id=2
    )
    tables.add(
        "econ_scenarios", econ_id=3, ur2_id=2, sp_id=9, inc1_id=None, aigrm_id=None
    )
    runs = {
        1: (1, 1),
        2: (1, 2),
        3: (2, 3),
        4: (None, 1),
        5: (7, 1),
        6: (4, 9),
        7: (1, 1),
        5000: (2, 2),
    }
    for run_id, (dem_id, econ_id) in runs.items():
        started_at = timestamp_at_minute(random.randrange(MINUTES_PER_YEAR))
        tables.add(
            "model_runs",
            run_id=run_id,
            dem_id=dem_id,
            econ_id=econ_id,
            started_at=started_at,
        )


def _generate_cells(random: Random, race_column: str) -> list[Row]:
    return [
        {
            "age": age,
            race_column: race,
            "sex": sex,
            "gq_type": gq_type,
            "mildep": mildep,
        }
        | {"persons": random.randrange(50, 900), "households": random.randrange(60)}
        for (age, race, sex), ((gq_type, mildep), probability) in product(
            COHORTS, CELL_TYPE_PROBABILITIES.items()
        )
        if random.random() < probability
    ]


def _add_populations(tables: InputTablesBuilder, random: Random) -> None:
    for version, region_id in product([1, 2], REGIONS):
        for cell in _generate_cells(random, "r"):
            not_mil = cell["persons"] - random.randrange(20)
            tables.add(
                "base_population",
                base_population_id=version,
                region_id=region_id,
                not_mil=not_mil,
                **cell,
            )
    for run_id, region_id, yr in product([1, 2, 3, 4, 5, 9, 5000], REGIONS, YEARS):
        key = {"run_id": run_id, "region_id": region_id, "yr": yr}
        if random.random() < 0.6:
            for cell in _generate_cells(random, "race_ethn"):
                tables.add("run_population", **key, **cell)
        if random.random() < 0.6:
            for age, race, sex in COHORTS:
                flows = {
                    name: random.randrange(30)
                    for name in [*MIGRATION_FLOWS, "deaths", "new_born"]
                }
                tables.add(
                    "run_flows", **key, age=age, race_ethn=race, sex=sex, **flows
                )


def _add_demographic_rates(tables: InputTablesBuilder, random: Random) -> None:
    for yr, (age, race, sex) in product(YEARS, COHORTS):
        cohort = {"yr": yr, "age": age, "sex": sex}
        tables.add("random_numbers", **cohort, race=race, random_number=random.random())
        for version in (1, 2):
            # Two-decimal rates produce many rounding ties (products ending in exactly .5).
            rates = {
                name: round(random.uniform(0, 0.05), 2) for name in MIGRATION_RATES
            }
            tables.add(
                "migration_rates",
                migration_rate_id=version,
                **cohort,
                race=race,
                **rates,
            )
            for rate_type, max_rate in COHORT_RATES.items():
                tables.rate(
                    rate_type,
                    round(random.uniform(0, max_rate), 2),
                    version,
                    **cohort,
                    race_ethn=race,
                )
    for yr, age in product(YEARS, [*range(3, 20), *range(85, 99)]):
        tables.rate("DEATH", random.uniform(0.0005, 0.0015) * age, yr=yr, age=age)


def _add_economic_rates(tables: InputTablesBuilder, random: Random) -> None:
    for version, yr in product([1, 2], [*YEARS, 2020]):
        for rate_type, max_rate in YEARLY_RATES.items():
            tables.econ_rate(
                rate_type, random.uniform(0.7, 1) * max_rate, version, yr=yr
            )
        for sector in ("Farms", "farms", "Trade", "Öl"):
            tables.econ_rate("sector_share", 0.25, version, yr=yr, sector=sector)
            tables.econ_rate(
                "annual_pay", random.uniform(2e4, 9e4), version, yr=yr, sector=sector
            )
        for age_band, race, sex in product(
            ["00_04", "20_20", "21_21", "22_24", "65_66", "85_99"], RACES, SEXES
        ):
            group = {"yr": yr, "age_cat": age_band, "race": race, "sex": sex}
            tables.econ_rate("lfpr", random.random(), version, **group)
            tables.econ_rate("ur2", random.uniform(0, 0.2), version, **group)
        for age_band, income_type in product(
            ["18_24", "65_74", "75_99", "20_20"], [*NON_WAGE_INCOME, "wagp"]
        ):
            amounts = {
                "income": random.uniform(1e3, 3e4),
                "income_share": random.random(),
            }
            tables.add(
                "income_shares",
                income_id=version,
                yr=yr,
                age_cat=age_band,
                income_type=income_type,
                **amounts,
            )


def _add_external_figures(tables: InputTablesBuilder, random: Random) -> None:
    measures = {
        "state": TREND_MEASURES,
        "peer_dem": TREND_MEASURES,
        "peer_econ": [
            *UNEARNED_INCOME.values(),
            *EMPLOYMENT_COMPARISON_MEASURES,
            "taxable_retail_sales",
        ],
    }
    for publisher, scenario, region_id, yr in product(
        measures, [1, 2], REGIONS, [*YEARS, 2020]
    ):
        key = {
            "publisher": publisher,
            "dem_id": scenario,
            "econ_id": scenario,
            "region_id": region_id,
            "yr": yr,
        }
        for name in measures[publisher]:
            amount = random.randrange(-4_000, 24_000) / 2
            tables.add("outside_forecasts", **key, measure_name=name, amount=amount)
    for region_id, yr in product(REGIONS, range(2011, 2018)):
        tables.add(
            "observed_population",
            region_id=region_id,
            yr=yr,
            population=5_000 + (region_id + yr) ** 2 % 900,
        )


def _inject_dirty_rows(tables: InputTablesBuilder, table: str, random: Random) -> None:
    """Inject corrections, nulls, sign and scale errors, late-arriving rows and duplicates."""
    rows = tables.rows[table]
    required_columns = NON_NULL_COLUMNS | (
        {"yr"} if table.startswith("run_") else set()
    )
    nullable_columns = [name for name in rows[0] if name not in required_columns]
    count_columns = ("persons", "mig_dout", "population")
    measure_columns = [
        name
        for name in nullable_columns
        if isinstance(rows[0][name], float) or name in count_columns
    ]
    for row in random.choices(rows, k=len(rows) // 6):
        name = random.choice(measure_columns)
        corrected = {
            column: value for column, value in row.items() if column != "row_id"
        }
        tables.add(
            table, **corrected | {name: row[name] * random.choice([-1, 0, 1, 2, 10])}
        )
    load_days = [random.randrange(364) for _ in range(8)] + [340]
    for row in rows:
        row["loaded_at"] = timestamp_at_minute(
            random.choice(load_days) * 24 * 60 + random.choice([0, 10, 40, 71, 1439])
        )
        if random.random() < 0.08:
            row[random.choice(nullable_columns)] = None
    rows += random.choices(rows, k=len(rows) // 10)
    random.shuffle(rows)
