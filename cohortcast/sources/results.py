"""Schemas, layouts and storage for the jobs' output tables."""

from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession

from cohortcast.domain import NON_WAGE_INCOME
from cohortcast.session import apply_defaults, run_concurrently
from cohortcast.sources.saved_table import SavedTable
from cohortcast.sources.schemas import INPUT_SCHEMAS
from cohortcast.sources.workspace import clearing_up, materialize, create_work_folder


class TableLayout(NamedTuple):
    """A table's schema, clustering column and partition columns; see ``SavedTable``."""

    schema: str
    cluster_by: str | None = None
    partition_by: tuple[str, ...] = ()


def _build_run_layout(columns_ddl: str) -> TableLayout:
    return TableLayout(
        f"run_id bigint, region_id bigint, yr int, {columns_ddl}", "run_id"
    )


def _build_run_year_layout(columns_ddl: str) -> TableLayout:
    return _build_run_layout(columns_ddl)._replace(partition_by=("yr",))


_COHORT_DDL = "age int, race_ethn string, sex string"
_CELL_DDL = f"{_COHORT_DDL}, gq_type string, mildep string"
_COUNTS_DDL = "persons bigint, households bigint"
_RATE_KEY_DDL = f"rate_type string, rate_version bigint, yr int, {_COHORT_DDL}"
_MIGRATION_DDL = "din double, dout double, fin double, fout double"
_RATE_PROBLEM_DDL = f"table_name string, row_id bigint, problem string, {_RATE_KEY_DDL}, rate double, {_MIGRATION_DDL}"
_DELIVERIES_DDL = """
    run_id bigint, period_start timestamp, word bigint, row_count int,
    first_at timestamp, last_at timestamp, first_yr int, last_yr int"""

TABLE_LAYOUTS = {
    # Run metadata.
    "runs": TableLayout(
        "run_id bigint, dem_id bigint, econ_id bigint, started_at timestamp, request string"
    ),
    "finished_stages": TableLayout(
        "run_id bigint, stage string, start_yr int, end_yr int"
    ),
    "skipped_scenarios": TableLayout(
        "dem_id bigint, start_yr int, end_yr int, reason string"
    ),
    "skipped_runs": TableLayout(
        "run_id bigint, dem_id bigint, econ_id bigint, reason string"
    ),
    "overflows": TableLayout("run_id bigint, region_id bigint, yr int"),
    # Demographic job outputs.
    "population": _build_run_year_layout(f"{_CELL_DDL}, {_COUNTS_DDL}"),
    "mig_out": _build_run_year_layout(
        f"{_COHORT_DDL}, mig_dout bigint, mig_fout bigint"
    ),
    "mig_in": _build_run_year_layout(f"{_COHORT_DDL}, mig_din bigint, mig_fin bigint"),
    "dead_pop": _build_run_year_layout(f"{_CELL_DDL}, deaths bigint"),
    "new_born": _build_run_year_layout(
        f"{_COHORT_DDL}, new_born bigint, new_born_survived bigint"
    ),
    "population_summary": _build_run_layout(
        "population bigint, households bigint, mig_out bigint, mig_in bigint, deaths bigint, new_born bigint"
    ),
    # Economic job outputs.
    "non_wage_income": _build_run_layout(
        ", ".join(f"{name} double" for name in NON_WAGE_INCOME.values())
    ),
    "sectors": _build_run_layout(
        "sector string, sector_share double, sector_jobs bigint, annual_pay double, tot_ann_job_pay double"
    ),
    "emp_summary": _build_run_layout("""
        labor_force bigint, unemployed bigint, work_force bigint, work_force_outside bigint,
        work_force_local bigint, jobs_local bigint, jobs_total bigint, jobs_external bigint,
        avg_wage double, jobs_total_wages double, jobs_local_wages double, jobs_external_wages double,
        wf_outside_wages double, military_income double, unearned_income double, selfemp_income double,
        personal_income double, taxable_retail_sales double"""),
    # Legacy model outputs. It also writes to the shared population table.
    "net_migration": _build_run_year_layout(f"""
        {_COHORT_DDL}, mig_din bigint, mig_dout bigint, mig_fin bigint, mig_fout bigint,
        mig_out_net bigint, mig_in_net bigint"""),
    "non_migrating": _build_run_year_layout(
        f"{_CELL_DDL}, persons bigint, mig_out_net bigint, non_mig_pop bigint"
    ),
    "deaths": _build_run_year_layout(
        f"{_CELL_DDL}, non_mig_pop bigint, death_rate double, deaths bigint"
    ),
    "survived": _build_run_year_layout(
        f"{_CELL_DDL}, non_mig_pop bigint, deaths bigint, survived bigint"
    ),
    "summary": _build_run_layout(
        "population bigint, hhp_persons bigint, ins_persons bigint, oth_persons bigint"
    ),
    # Per-scenario forecasts, persisted so they can be resumed or refreshed.
    "scenario_population": TableLayout(
        f"dem_id bigint, region_id bigint, yr int, {_CELL_DDL}, {_COUNTS_DDL}, ratio double",
        "dem_id",
        ("yr",),
    ),
    "finished_years": TableLayout("dem_id bigint, yr int"),
    "final_population": TableLayout(
        f"dem_id bigint, region_id bigint, {_CELL_DDL}, {_COUNTS_DDL}", "dem_id"
    ),
    "forecast_scenarios": TableLayout("""
        dem_id bigint, base_population_id bigint, migration_rate_id bigint, birth_rate_id bigint,
        death_rate_id bigint, householder_rate_id bigint, start_yr int, end_yr int"""),
    # Reports.
    "population_rollup": TableLayout(
        f"run_id bigint, yr int, total_level int, region_id bigint, race_ethn string, gq_type string, {_COUNTS_DDL}",
        "run_id",
    ),
    # Input ingestion and validation.
    "current_rates": TableLayout(
        f"{_RATE_KEY_DDL}, rate double, row_id bigint, loaded_at timestamp",
        "rate_version",
    ),
    "keyless_rates": TableLayout(INPUT_SCHEMAS["cohort_rates"]),
    "rate_problems": TableLayout(_RATE_PROBLEM_DDL),
    "repaired_migration_rates": TableLayout(
        INPUT_SCHEMAS["migration_rates"], "migration_rate_id"
    ),
    "repaired_cohort_rates": TableLayout(INPUT_SCHEMAS["cohort_rates"], "rate_version"),
    "rate_repairs": TableLayout(
        f"table_name string, {_RATE_KEY_DDL}, given_rate double, rate double, status string"
    ),
    "set_aside_rates": TableLayout(_RATE_PROBLEM_DDL),
    "clean_base_population": TableLayout(
        f"{INPUT_SCHEMAS['base_population']}, copies bigint"
    ),
    "rejected_base_population": TableLayout(
        f"{INPUT_SCHEMAS['base_population']}, copies bigint, status string"
    ),
    "loaded_base_population": TableLayout(
        INPUT_SCHEMAS["base_population"].removesuffix(", loaded_at timestamp")
    ),
    "malformed_records": TableLayout("source_file string, raw_text string"),
    # Streaming job outputs and the edit history tables they are derived from.
    "current_migration_rates": TableLayout(
        f"migration_rate_id bigint, yr int, age int, race string, sex string, row_id bigint, {_MIGRATION_DDL}"
    ),
    "keyless_migration_rates": TableLayout(INPUT_SCHEMAS["migration_rates"]),
    "rate_edits": TableLayout(
        f"row_id bigint, {_RATE_KEY_DDL}, rate double", "rate_version"
    ),
    "rate_alerts": TableLayout(
        f"row_id bigint, {_RATE_KEY_DDL}, old_rate double, new_rate double"
    ),
    "daily_rate_edits": TableLayout(
        "rate_type string, rate_version bigint, yr int, day_start timestamp, word bigint, row_count int",
        "rate_version",
    ),
    "scenario_impact": TableLayout(
        "dem_id bigint, day_start timestamp, rate_type string, edits bigint, first_yr int"
    ),
    "cell_edits": _build_run_year_layout(f"{_CELL_DDL}, {_COUNTS_DDL}, row_id bigint"),
    "run_totals": _build_run_layout(f"cells bigint, {_COUNTS_DDL}"),
    "exposure_edits": _build_run_year_layout(
        f"{_COHORT_DDL}, is_flow boolean, persons bigint, deaths bigint, mig_dout bigint, mig_fout bigint, row_id bigint"
    ),
    "flow_rates": _build_run_layout(
        "cohorts bigint, exposure bigint, deaths bigint, leavers bigint, death_rate double, leaving_rate double"
    ),
    "hourly_deliveries": TableLayout(_DELIVERIES_DDL, "run_id"),
    "export_progress": TableLayout(
        "run_id bigint, hour_start timestamp, row_count bigint, first_yr int, last_yr int"
    ),
    "slot_deliveries": TableLayout(_DELIVERIES_DDL, "run_id"),
    "export_sessions": TableLayout(
        "run_id bigint, first_at timestamp, last_at timestamp, row_count bigint, last_yr int"
    ),
}


class ResultStore:
    """A directory of result tables."""

    def __init__(self, spark: SparkSession, folder: str):
        apply_defaults(spark)
        self.spark = spark
        self.folder = folder.rstrip("/")

    @classmethod
    def open(cls, spark: SparkSession, folder: str | None = None) -> Self:
        """Open the store in ``folder``, or create a temporary one on shared storage that is deleted on exit."""
        return cls(spark, folder or create_work_folder(spark, "results"))

    def table(self, name: str) -> SavedTable:
        return SavedTable(self.spark, f"{self.folder}/{name}", *TABLE_LAYOUTS[name])

    def read(self, name: str, **values: int) -> DataFrame:
        """Read a table with optional equality filters, e.g. ``read("population", run_id=7, yr=2020)``."""
        return self.table(name).read(
            **{column: [value] for column, value in values.items()}
        )

    def overwrite(
        self, tables: Mapping[str, DataFrame], gathered: Collection[str] = ()
    ) -> None:
        """Overwrite several tables concurrently. Those in ``gathered`` are already partitioned and skip the shuffle."""
        writes = [
            partial(self.table(name).overwrite, df, name in gathered)
            for name, df in tables.items()
        ]
        run_concurrently(self.spark, writes)

    def replace(
        self,
        tables: Mapping[str, DataFrame],
        by: Sequence[str],
        scope: DataFrame | None = None,
    ) -> dict[str, DataFrame]:
        """Replace rows by key in several tables concurrently and return the new rows; see ``SavedTable.replace``."""
        writes = [
            partial(self.table(name).replace, df, by, scope)
            for name, df in tables.items()
        ]
        return dict(zip(tables, run_concurrently(self.spark, writes)))

    def replace_from(
        self,
        cells: DataFrame,
        derive_tables: Callable[[DataFrame], Mapping[str, DataFrame]],
        by: Sequence[str],
        scope: DataFrame | None = None,
        gathered: bool = False,
    ) -> dict[str, DataFrame]:
        """Like ``replace``, for tables that ``derive_tables`` builds from the same per-run, per-year ``cells``.

        The cells are repartitioned for writing (unless already ``gathered``) and materialized once for all tables.
        """
        population = self.table("population")

        def write_table(table: SavedTable, df: DataFrame) -> DataFrame:
            return table.replace(
                df, by, scope, gathered=table.folders == population.folders
            )

        with clearing_up():
            tables = derive_tables(
                materialize(cells if gathered else population.gather(cells), "cells")
            )
            writes = [
                partial(write_table, self.table(name), df)
                for name, df in tables.items()
            ]
            return dict(zip(tables, run_concurrently(self.spark, writes)))
