"""Ingest new input rows and quarantine invalid ones."""

from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.domain import RATE_KEY
from cohortcast.operators.edits import current_rows, has_complete_key
from cohortcast.operators.validation import ACCEPTED, rate_problems, with_base_status
from cohortcast.session import run_concurrently
from cohortcast.sources.csv_files import read_csv
from cohortcast.sources.inputs import Inputs
from cohortcast.sources.results import TABLE_LAYOUTS, ResultStore
from cohortcast.sources.workspace import materialize


def load_population_csv(
    store: ResultStore, path: str, line_separator: str = "\n"
) -> DataFrame:
    """Load base population files into ``loaded_base_population`` and return that table.

    Records that do not match the schema, or lack an integer ``persons`` value, are written to
    ``malformed_records`` with their raw text.
    """
    schema = TABLE_LAYOUTS["loaded_base_population"].schema
    records = materialize(
        read_csv(store.spark, path, schema, ["persons"], line_separator), "csv-records"
    )
    is_valid = F.col("raw_text").isNull()
    store.overwrite(
        {
            "loaded_base_population": records.where(is_valid),
            "malformed_records": records.where(~is_valid),
        }
    )
    return store.read("loaded_base_population")


def validate_base_population(inputs: Inputs, store: ResultStore) -> DataFrame:
    """Split the rows into ``clean_base_population`` and ``rejected_base_population`` and return their union."""
    df = materialize(with_base_status(inputs.checked("base_population")), "base-status")
    is_valid = F.col("status") == ACCEPTED
    store.overwrite(
        {
            "clean_base_population": df.where(is_valid),
            "rejected_base_population": df.where(~is_valid),
        }
    )
    valid_rows = store.read("clean_base_population").withColumn(
        "status", F.lit(ACCEPTED)
    )
    return valid_rows.unionByName(store.read("rejected_base_population"))


def validate_rates(inputs: Inputs, store: ResultStore) -> DataFrame:
    """Save and return ``rate_problems``, which lists each invalid rate row once per violated rule."""
    violations = rate_problems(
        inputs.checked("migration_rates"), inputs.checked("cohort_rates")
    )
    return store.table("rate_problems").overwrite(violations)


def merge_rate_load(store: ResultStore, edits: DataFrame) -> None:
    """Upsert a load into ``current_rates``. Edits with an incomplete key are written to ``keyless_rates``.

    Only the keys in the load are rewritten. The latest edit per key always wins, so loads can be
    replayed or arrive out of order.
    """
    target = store.table("current_rates")
    keyed = edits.where(has_complete_key(RATE_KEY))
    keyless = edits.where(~has_complete_key(RATE_KEY)).distinct()

    def upsert_rates() -> None:
        candidates = keyed.unionByName(target.read_matching(keyed.select(*RATE_KEY)))
        target.replace(
            current_rows(candidates, RATE_KEY, ["rate", "row_id", "loaded_at"]),
            RATE_KEY,
        )

    run_concurrently(
        store.spark,
        [
            upsert_rates,
            partial(store.table("keyless_rates").replace, keyless, ["row_id"]),
        ],
    )


def merge_quarterly_loads(inputs: Inputs, store: ResultStore) -> DataFrame:
    """Upsert the cohort rates one UTC calendar quarter at a time, oldest first, and return ``current_rates``."""
    edits = inputs.raw("cohort_rates")
    utc_date = F.date_from_unix_date(
        F.floor(F.unix_seconds("loaded_at") / 86_400).cast("int")
    )
    for (quarter,) in sorted(
        edits.select(F.trunc(utc_date, "quarter")).distinct().collect()
    ):
        start, end = _quarter_bounds(quarter)
        merge_rate_load(
            store,
            edits.where((F.col("loaded_at") >= start) & (F.col("loaded_at") < end)),
        )
    return store.read("current_rates")


def _quarter_bounds(quarter_start: date) -> tuple[datetime, datetime]:
    year_offset, month_index = divmod(quarter_start.month + 2, 12)
    return (
        datetime(quarter_start.year, quarter_start.month, 1, tzinfo=UTC),
        datetime(quarter_start.year + year_offset, month_index + 1, 1, tzinfo=UTC),
    )
