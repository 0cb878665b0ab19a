"""Ingest the marketplace's CSV exports into the typed tables that every other job reads."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    struct,
    when,
    zeroifnull,
)

from duecast.functions.expressions import sum_if
from duecast.operators.concurrency import map_concurrently
from duecast.operators.frames import create_local_df, union_by_name
from duecast.sources.csv_files import read_large_csv
from duecast.sources.schemas import MARKETPLACE_SCHEMAS
from duecast.sources.storage import exists, write_table
from duecast.sources.tables import Tables

# All columns are unpivoted into one table, where each value is compared as a bigint, a double or otherwise a string.
_STORAGE_TYPES = ("bigint", "double", "string")
_STORAGE_TYPE_BY_DTYPE = {"int": "bigint", "bigint": "bigint", "double": "double"}


def load_raw_files(spark: SparkSession, csv_dir: str, tables_dir: str) -> DataFrame:
    """Load each ``NAME.csv`` (a file or a folder) in ``csv_dir`` into a table and return the column profile.

    All exports are validated before anything is written, so a missing file, a missing column or a malformed
    record leaves the previous load intact. A row count mismatch between source and target also fails the job.
    """
    export_paths = {name: f"{csv_dir}/{name}.csv" for name in MARKETPLACE_SCHEMAS}
    if missing_paths := [
        path for path in export_paths.values() if not exists(spark, path)
    ]:
        raise FileNotFoundError(f"Missing exports: {', '.join(missing_paths)}")

    def parse_export(name: str) -> tuple[DataFrame, int]:
        source_df = read_large_csv(spark, export_paths[name], MARKETPLACE_SCHEMAS[name])
        # Hash every column to force parsing; a plain count would let the reader skip the values.
        return (
            source_df,
            source_df.agg(count("*"), F.max(F.hash(*source_df.columns))).collect()[0][
                0
            ],
        )

    parsed_exports = dict(
        zip(export_paths, map_concurrently(spark, parse_export, export_paths))
    )

    def write_and_verify(name: str) -> DataFrame:
        source_df, n_records = parsed_exports[name]
        stored_df = write_table(source_df, Tables(spark, tables_dir).path(name))
        if (n_stored := stored_df.count()) != n_records:
            raise RuntimeError(
                f"{name}: stored {n_stored} rows, but the files hold {n_records}"
            )
        return stored_df

    return profile_columns(
        dict(zip(export_paths, map_concurrently(spark, write_and_verify, export_paths)))
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's row, null, distinct and (for strings) character counts, for reconciling a load."""
    group_cols = ("table_name", "column_name", "is_text")
    n = col("n")
    is_null = reduce(
        and_, (col(storage_type).isNull() for storage_type in _STORAGE_TYPES)
    )
    return (
        union_by_name(_cells(name, df) for name, df in tables.items())
        .groupBy(*group_cols, *_STORAGE_TYPES)
        .agg(F.sum(n).alias("n"))
        .groupBy(*group_cols)
        .agg(
            F.sum(n).alias("n_rows"),
            sum_if(is_null, n).alias("n_null"),
            count_if(~is_null).alias("n_distinct"),
            when(col("is_text"), zeroifnull(F.sum(n * length("string")))).alias(
                "n_chars"
            ),
        )
        .drop("is_text")
    )


def _cells(table_name: str, df: DataFrame) -> DataFrame:
    """Unpivot to one row per cell, plus a zero-count placeholder per column so that empty tables are profiled too."""

    def build_cell_struct(column: str, dtype: str) -> Column:
        storage_type = _STORAGE_TYPE_BY_DTYPE.get(dtype, "string")
        value_cols = [
            (col(column) if t == storage_type else lit(None)).cast(t).alias(t)
            for t in _STORAGE_TYPES
        ]
        return struct(
            lit(column).alias("column_name"),
            lit(dtype == "string").alias("is_text"),
            *value_cols,
        )

    cells_df = df.select(
        lit(1).alias("n"),
        inline(array(*(build_cell_struct(*field) for field in df.dtypes))),
    )
    placeholder_rows = [(0, column, dtype == "string") for column, dtype in df.dtypes]
    placeholder_df = create_local_df(
        df.sparkSession, placeholder_rows, "n int, column_name string, is_text boolean"
    ).coalesce(1)
    return union_by_name([cells_df, placeholder_df]).withColumn(
        "table_name", lit(table_name)
    )
