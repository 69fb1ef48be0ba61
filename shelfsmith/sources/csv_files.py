"""CSV exports (RFC 4180, header row) that round-trip losslessly."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfsmith.sources.schemas import column_names

_CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV is not splittable (one task reads each file), so cap the file size.
_ROWS_PER_FILE = 1_000_000


def write_csv(
    df: DataFrame, path: str, null_value: str = "", rows_per_file: int = _ROWS_PER_FILE
) -> None:
    """Overwrite the CSV export at ``path``. Nulls are written as ``null_value``, empty strings as ``""``.

    Set ``rows_per_file`` to 0 to write one file per partition.
    """
    options = {
        **_CSV_OPTIONS,
        "nullValue": null_value,
        "maxRecordsPerFile": rows_per_file,
    }
    df.write.mode("overwrite").options(**options).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: str, null_value: str = ""
) -> DataFrame:
    """Read a CSV export, failing on a header or a value that does not match ``schema``."""
    # An unquoted empty field is always null. With the default nullValue a quoted empty string would
    # be null too, so use a random sentinel that does not occur in any file.
    options = {**_CSV_OPTIONS, "nullValue": null_value or uuid.uuid4().hex}
    # charToEscapeQuoteEscaping defaults to NUL, which would strip NUL characters from quoted strings.
    reader = spark.read.schema(schema).options(**options, charToEscapeQuoteEscaping='"')
    return reader.csv(path, multiLine=True, enforceSchema=False, mode="FAILFAST")


def export_csv(
    df: DataFrame,
    path: str,
    schema: str,
    null_value: str = "",
    rows_per_file: int = _ROWS_PER_FILE,
) -> DataFrame:
    """Write the columns of ``schema`` as CSV and return a DataFrame backed by the export."""
    write_csv(df.select(column_names(schema)), path, null_value, rows_per_file)
    return read_csv(df.sparkSession, path, schema, null_value)
