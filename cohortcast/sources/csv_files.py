"""Lossless CSV I/O that preserves whitespace, line breaks, and the difference between null and empty strings."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# RFC 4180 with LF line endings: quotes are escaped by doubling and backslashes are literal.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Multiline CSV files are not splittable across tasks, so keep them small.
RECORDS_PER_FILE = 2_000_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV to a new directory, encoding nulls as empty fields, empty strings as ``""`` and arrays as JSON."""
    json_columns = {
        name: F.to_json(name) for name, dtype in df.dtypes if dtype.startswith("array")
    }
    df.withColumns(json_columns).write.options(
        **CSV_OPTIONS, maxRecordsPerFile=RECORDS_PER_FILE
    ).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    required_columns: Sequence[str] = (),
    line_separator: str = "\n",
) -> DataFrame:
    """Read CSV files with an explicit schema. The header must match the schema's column names.

    Adds ``source_file`` and ``raw_text`` columns. ``raw_text`` is populated only for malformed records:
    those that do not match the schema or have a null in any of ``required_columns``.
    """
    options = {
        **CSV_OPTIONS,
        "lineSep": line_separator,
        "multiLine": "true",
        "enforceSchema": "false",
        "columnNameOfCorruptRecord": "raw_text",
        # The parser substitutes this sentinel for unquoted empty fields, so it must not collide with real data.
        "nullValue": uuid.uuid4().hex,
    }
    df = spark.read.schema(f"{schema}, raw_text string").options(**options).csv(path)
    csv_text = F.to_csv(F.struct(*df.columns[:-1]), CSV_OPTIONS)
    text_if_missing = [
        F.when(F.col(name).isNull(), csv_text) for name in required_columns
    ]
    return df.withColumns(
        {
            "raw_text": F.coalesce("raw_text", *text_if_missing),
            "source_file": F.col("_metadata.file_path"),
        }
    )
