"""Small helpers for reshaping and creating DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, posexplode_outer
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from duecast.functions.expressions import double_array


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def unpivot_numeric(
    df: DataFrame, columns: Sequence[Column | str], *id_cols: str
) -> DataFrame:
    """Unpivot numeric columns into ``(column_no, value)`` rows so that one aggregation can cover them all."""
    # Building the array first keeps the rest of the plan narrow enough for whole-stage codegen.
    array_df = df.select(*id_cols, double_array(columns).alias("values"))
    return array_df.select(
        *id_cols, posexplode_outer("values").alias("column_no", "value")
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a local relation, whose size Spark knows, from driver-side rows (one per feature, trial or fold)."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def paginate(df: DataFrame, key_col: str, page_size: int) -> Iterator[list[Row]]:
    """Yield pages of job rows, such as trials or saved models, using keyset pagination on the unique ``key_col``."""
    page = df.orderBy(key_col).take(page_size)
    while page:
        yield page
        page = (
            df.where(col(key_col) > page[-1][key_col]).orderBy(key_col).take(page_size)
            if len(page) == page_size
            else []
        )


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Fail fast with a ValueError that lists all missing columns."""
    if missing := sorted(set(columns) - set(df.columns)):
        raise ValueError(f"Missing columns: {', '.join(missing)}")
