"""Batch and streaming readers for CSV, JSON Lines and Parquet feeds.

Schemas are always explicit. Values are read unchanged: nulls stay distinct from empty strings, and
surrounding whitespace, quotes, backslashes and line breaks are preserved. A malformed record fails the read.
"""

from __future__ import annotations

from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.schemas import STG_SALES
from starmart.table import Table

# Write options that producers use for each format. CSV follows RFC 4180, with a header.
_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
FORMAT_OPTIONS = {
    "csv": {
        "header": "true",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        **_TIMESTAMP_OPTIONS,
    },
    "json": _TIMESTAMP_OPTIONS,
    "parquet": {},
}


def _read_options(file_format: str) -> dict[str, str]:
    if file_format not in FORMAT_OPTIONS:
        raise ValueError(
            f"Unknown format {file_format!r}; expected one of {sorted(FORMAT_OPTIONS)}"
        )
    options = {
        **FORMAT_OPTIONS[file_format],
        "mode": "FAILFAST",
        "recursiveFileLookup": "true",
    }
    # Drop the fixed format so that any ISO 8601 timestamp can be parsed.
    options.pop("timestampFormat", None)
    if file_format == "csv":
        # Spark reads a quoted empty field as null unless nullValue is set to a non-empty sentinel.
        options |= {
            "multiLine": "true",
            "enforceSchema": "false",
            "nullValue": uuid4().hex,
        }
    return options


def read_feed(
    spark: SparkSession, feed: Table, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read all rows of ``feed`` from a file, or recursively from a directory."""
    return spark.read.load(path, file_format, feed.schema, **_read_options(file_format))


def stream_feed(
    spark: SparkSession,
    feed: Table,
    source_dir: str,
    file_format: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the rows of ``feed`` as files arrive in ``source_dir``, oldest file first."""
    options = _read_options(file_format)
    if max_files_per_trigger:
        options["maxFilesPerTrigger"] = str(max_files_per_trigger)
    return spark.readStream.load(source_dir, file_format, feed.schema, **options)


def filter_by_order_date(
    staged: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    """Filter staged sales to order dates from ``start`` to ``end``, inclusive. Either bound may be None."""
    if start and end and start > end:
        raise ValueError(f"The period starts on {start}, after its end on {end}")
    if start:
        staged = staged.where(F.col("order_date") >= start)
    if end:
        staged = staged.where(F.col("order_date") <= end)
    return staged


def read_staged_sales(
    spark: SparkSession, path: str, file_format: str, start: date, end: date
) -> DataFrame:
    """Read the staged sales lines for a date range."""
    return filter_by_order_date(
        read_feed(spark, STG_SALES, path, file_format), start, end
    )
