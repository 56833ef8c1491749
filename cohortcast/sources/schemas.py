"""Declared schemas of the input tables."""

from pyspark.sql.types import StructType

INPUT_SCHEMAS = {
    "dem_scenarios": """
        dem_id bigint, base_population_id bigint, migration_rate_id bigint, birth_rate_id bigint,
        death_rate_id bigint, householder_rate_id bigint, legacy_rate_id bigint,
        start_yr int, end_yr int, desc_short string""",
    "econ_scenarios": """
        econ_id bigint, ur1_id bigint, ur2_id bigint, lfpr_id bigint, ss_id bigint, sp_id bigint,
        oc_id bigint, ic_id bigint, lj_id bigint, inc1_id bigint, trs_id bigint, mp_id bigint,
        aigr_id bigint, aigrm_id bigint""",
    "model_runs": "run_id bigint, dem_id bigint, econ_id bigint, started_at timestamp",
    "base_population": """
        row_id bigint, base_population_id bigint, region_id bigint, age int, r string, sex string,
        gq_type string, mildep string, persons bigint, households bigint, not_mil bigint,
        note string, loaded_at timestamp""",
    "migration_rates": """
        row_id bigint, migration_rate_id bigint, yr int, age int, race string, sex string,
        din double, dout double, fin double, fout double, loaded_at timestamp""",
    "cohort_rates": """
        row_id bigint, rate_type string, rate_version bigint, yr int, age int, race_ethn string,
        sex string, rate double, loaded_at timestamp""",
    "random_numbers": """
        row_id bigint, yr int, age int, race string, sex string, random_number double,
        loaded_at timestamp""",
    "econ_rates": """
        row_id bigint, rate_type string, rate_version bigint, yr int, age_cat string, sex string,
        race string, sector string, rate double, loaded_at timestamp""",
    "income_shares": """
        row_id bigint, income_id bigint, yr int, age_cat string, income_type string, income double,
        income_share double, loaded_at timestamp""",
    "run_population": """
        row_id bigint, run_id bigint, region_id bigint, yr int, age int, race_ethn string, sex string,
        gq_type string, mildep string, persons bigint, households bigint, loaded_at timestamp""",
    "run_flows": """
        row_id bigint, run_id bigint, region_id bigint, yr int, age int, race_ethn string, sex string,
        mig_dout bigint, mig_fout bigint, mig_din bigint, mig_fin bigint, deaths bigint,
        new_born bigint, loaded_at timestamp""",
    "outside_forecasts": """
        row_id bigint, publisher string, dem_id bigint, econ_id bigint, region_id bigint, yr int,
        measure_name string, amount double, note string, loaded_at timestamp""",
    "observed_population": """
        row_id bigint, region_id bigint, yr int, population bigint, births bigint, deaths bigint,
        net_migration bigint, loaded_at timestamp""",
}


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a table or has the wrong type."""


def validate_schema(table: str, actual_schema: StructType) -> None:
    """Raise ``SchemaMismatch`` listing any missing or wrongly typed columns. Extra columns are allowed."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    expected_types = {
        f.name: f.dataType.simpleString()
        for f in StructType.fromDDL(INPUT_SCHEMAS[table])
    }
    mismatches = [
        f"{name} should be {dtype} but is {actual_types.get(name, 'missing')}"
        for name, dtype in expected_types.items()
        # Accept timestamp_ntz columns, which are read as UTC.
        if actual_types.get(name, "").removesuffix("_ntz") != dtype
    ]
    if mismatches:
        raise SchemaMismatch(f"{table}: {'; '.join(mismatches)}")
