"""Helpers for building small test input tables row by row. All data is synthetic."""

from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from cohortcast.domain import NON_WAGE_INCOME
from cohortcast.sources.schemas import INPUT_SCHEMAS

BASE_TIMESTAMP = datetime(2017, 1, 1, tzinfo=UTC)
DECEMBER_TIMESTAMP = datetime(2017, 12, 1, tzinfo=UTC)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}
# Default values, which tests can override. IDs default to 1 (row_id auto-increments) and other columns to null.
COLUMN_DEFAULTS = {
    **dict.fromkeys(["yr", "start_yr", "end_yr"], 2011),
    **dict.fromkeys(["r", "race", "race_ethn"], "H"),
    **dict.fromkeys(["loaded_at", "started_at"], BASE_TIMESTAMP),
    "age": 30,
    "sex": "F",
    "gq_type": "HHP",
    "mildep": "N",
}

Row = dict[str, Any]


def timestamp_at_minute(offset_minutes: float) -> datetime:
    return BASE_TIMESTAMP + timedelta(minutes=offset_minutes)


def arrow_schema(table: str) -> pa.Schema:
    columns = (column.split() for column in INPUT_SCHEMAS[table].split(","))
    return pa.schema([(name, ARROW_TYPES[data_type]) for name, data_type in columns])


def write_rows(table: str, rows: list[Row], path: Path) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, arrow_schema(table)), path)


class InputTablesBuilder:
    def __init__(self, folder: Path):
        self.folder = folder
        self.rows: dict[str, list[Row]] = {table: [] for table in INPUT_SCHEMAS}
        self._row_ids = count(1)

    def add(self, table: str, **values: Any) -> Row:
        """Append a row as the table's latest record and return it."""
        columns = arrow_schema(table).names
        assert set(values) <= set(
            columns
        ), f"{table} has no {set(values) - set(columns)}"
        defaults = COLUMN_DEFAULTS | {"row_id": next(self._row_ids)}
        row = {
            name: defaults.get(name, 1 if name.endswith("_id") else None)
            for name in columns
        } | values
        self.rows[table].append(row)
        return row

    def cell(self, persons: int | None, **values: Any) -> Row:
        return self.add("base_population", persons=persons, **values)

    def rate(
        self, rate_type: str, rate: float | None, rate_version: int = 1, **values: Any
    ) -> Row:
        return self.add(
            "cohort_rates",
            rate_type=rate_type,
            rate_version=rate_version,
            rate=rate,
            **values,
        )

    def econ_rate(
        self, rate_type: str, rate: float | None, rate_version: int = 1, **values: Any
    ) -> Row:
        return self.add(
            "econ_rates",
            rate_type=rate_type,
            rate_version=rate_version,
            rate=rate,
            **values,
        )

    def write(self) -> str:
        """Write all tables to Parquet, including empty ones, and return the folder path."""
        for table, rows in self.rows.items():
            write_rows(table, rows, self.folder / f"{table}.parquet")
        return str(self.folder)


def add_town(tables: InputTablesBuilder) -> None:
    """Add 2016 data for women aged 30: 1,000 civilians, 100 military in households and 50 in group quarters."""
    tables.add("dem_scenarios")
    tables.add("econ_scenarios", ur1_id=7, ur2_id=8)
    tables.add("model_runs")
    tables.cell(800, not_mil=800)
    tables.cell(300, not_mil=200, mildep="Y")
    tables.add("run_population", yr=2016, persons=850)
    tables.add("run_population", yr=2016, persons=250, mildep="Y")
    tables.add("run_population", yr=2016, persons=50, gq_type="MIL")
    tables.econ_rate("lfpr", 0.8, yr=2016, age_cat="30_34")
    tables.econ_rate("ur2", 0.1, 7, yr=2016, age_cat="30_34")
    tables.econ_rate("ur1", 0.05, 8, yr=2016)
    yearly_rates = {
        "wtlh_lh": 0.1,
        "jlw": 1.25,
        "wh_whlh": 1.2,
        "trs_pct": 0.5,
        "aigr": 0.125,
        "aigrm": 0.25,
    }
    for rate_type, rate in (
        yearly_rates | {"annual_pay_hp": 30.0, "annual_pay_gq": 20.0}
    ).items():
        tables.econ_rate(rate_type, rate, yr=2016)
    for yr, sector, share, pay in [
        (2016, "Farms", 0.25, 10.0),
        (2016, "Trade", 0.75, 20.0),
        (2030, "Farms", 1.0, 9.0),
    ]:
        tables.econ_rate("sector_share", share, yr=yr, sector=sector)
        tables.econ_rate("annual_pay", pay, yr=yr, sector=sector)
    for income_type in [*NON_WAGE_INCOME, "wagp"]:
        tables.add(
            "income_shares",
            yr=2016,
            age_cat="25_34",
            income_type=income_type,
            income=2.0,
            income_share=0.25,
        )
