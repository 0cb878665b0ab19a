"""Lossless CSV I/O: RFC 4180 quoting, with an unquoted empty field for null and ``""`` for the empty string."""

from __future__ import annotations

from urllib.parse import unquote, urlsplit
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, octet_length, replace
from pyspark.sql.types import StructType

from duecast.operators.concurrency import map_concurrently
from duecast.operators.frames import union_by_name

Schema = str | StructType

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a folder of CSV files with headers, overwriting any existing output."""
    df.write.options(
        **_CSV_OPTIONS, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    ).csv(path, mode="overwrite")


def read_csv(
    spark: SparkSession, path: str | list[str], schema: Schema, multi_line: bool = True
) -> DataFrame:
    """Read a CSV file or folder. A malformed record or a header that does not match the schema fails the job.

    With ``multi_line``, values may contain line breaks, but files cannot be split across tasks.
    """
    return spark.read.options(
        **_CSV_OPTIONS,
        mode="FAILFAST",
        enforceSchema=False,
        multiLine=multi_line,
        # With the default nullValue (the empty string), quoted empty strings would also be read as null.
        nullValue=uuid4().hex,
    ).csv(path, schema=schema)


def read_large_csv(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Like ``read_csv``, but split files across tasks unless they contain multi-line values.

    A first pass detects such values by looking for lines with an odd number of quotes. It collects at most one path
    per file, and the driver already holds those paths to plan the scan.
    """
    lines_df = spark.read.text(path)
    n_quotes = octet_length("value") - octet_length(replace("value", lit('"')))
    multi_line_files_df = (
        lines_df.where(n_quotes % 2 == 1).select("_metadata.file_path").distinct()
    )
    multi_line_paths = {
        urlsplit(row.file_path).path for row in multi_line_files_df.collect()
    }
    files_by_mode = {False: [], True: []}
    for file_uri in lines_df.inputFiles():
        files_by_mode[urlsplit(file_uri).path in multi_line_paths].append(
            unquote(file_uri)
        )
    if not all(files_by_mode.values()):
        return read_csv(spark, path, schema, multi_line=bool(multi_line_paths))
    return union_by_name(
        read_csv(spark, paths, schema, multi_line)
        for multi_line, paths in files_by_mode.items()
    )


def write_report(report_df: DataFrame, path: str) -> DataFrame:
    """Write a small report (one row per feature, model or trial) as a single CSV file and read it back."""
    write_csv(report_df.coalesce(1), path)
    return read_csv(report_df.sparkSession, path, report_df.schema)


def write_reports(folder: str, /, **reports: DataFrame) -> None:
    """Write each report to ``NAME.csv`` under ``folder``."""
    spark = next(iter(reports.values())).sparkSession
    map_concurrently(
        spark, lambda name: write_report(reports[name], f"{folder}/{name}.csv"), reports
    )
