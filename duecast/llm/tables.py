"""Helpers for materialising and joining the intermediate tables of the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, pmod, struct, xxhash64

from duecast.operators.tasks import arrow_type
from duecast.session import temporary_defaults
from duecast.sources.storage import new_scratch_path

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_IDS = 1_000_000
N_SALTS = 1024

_WRITE_SETTINGS = {
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Once a table is materialised, its upstream shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def stored(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialise a DataFrame to shared storage, where it survives executor loss, and read it back.

    The data is written to the given scratch folder, or otherwise kept until the application ends.
    """
    spark = df.sparkSession
    path = f"{folder}/{uuid4().hex}" if folder else new_scratch_path(spark, "corpus")
    with temporary_defaults(spark, _WRITE_SETTINGS):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def select_valid_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a bigint and ``text``, dropping rows where either is null."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), col("text").alias("text")
    ).dropna()


def attach(
    rows: DataFrame,
    facts: DataFrame,
    keys: Sequence[str] | Mapping[str, Column],
    n_facts: int | None = None,
) -> DataFrame:
    """Left join ``facts`` onto ``rows``, adding its non-key columns.

    ``keys`` names columns of both tables, or maps the key columns of ``facts`` to expressions over ``rows``. The join
    is null-safe, and an added column replaces one of the same name. ``facts`` is broadcast if ``n_facts`` is given
    and at most ``MAX_BROADCAST_ROWS``. Otherwise both sides are shuffled just for this join, which is the plan shape
    adaptive query execution needs to split a skewed key of ``rows`` across tasks.
    """
    keys = keys if isinstance(keys, Mapping) else {name: col(name) for name in keys}
    struct_col = unique_column_name(rows, "fact")
    packed_facts = facts.select(struct("*").alias(struct_col))
    fact = col(struct_col)
    if n_facts is not None and n_facts <= MAX_BROADCAST_ROWS:
        packed_facts = broadcast(packed_facts)
    joined = rows.join(
        packed_facts,
        [expr.eqNullSafe(fact[name]) for name, expr in keys.items()],
        "left",
    )
    return joined.withColumns(
        {name: fact[name] for name in facts.columns if name not in keys}
    ).drop(struct_col)


def salted_join(
    rows: DataFrame, facts: DataFrame, keys: Sequence[str], salt_by: Column
) -> DataFrame:
    """Left join like ``attach``, salting each key across up to ``N_SALTS`` tasks. ``rows`` is read twice.

    A row of ``facts`` is replicated only for the salts that occur with its key, so rare keys add no overhead.
    """
    salt_col = unique_column_name(facts, "salt")
    salted_keys = {name: col(name) for name in keys} | {
        salt_col: hash_bucket(N_SALTS, salt_by)
    }
    distinct_keys = rows.select(
        *(expr.alias(name) for name, expr in salted_keys.items())
    ).distinct()
    return attach(rows, attach(distinct_keys, facts, keys), salted_keys)


def sparse_join(
    docs: DataFrame, facts: DataFrame, keys: Sequence[str] | Mapping[str, Column]
) -> DataFrame:
    """Left join like ``attach``, for a materialised table of any width that covers only some documents.

    ``keys`` must include ``doc_id``. Unmatched documents bypass the shuffle, unless ``facts`` has too many ids to
    broadcast.
    """
    # Force a sort-merge join: Spark estimates by compressed size, which does not bound the arrays in a broadcast.
    hinted_facts = facts.hint("merge")
    ids = broadcast(facts.select("doc_id"))
    if facts.count() > MAX_BROADCAST_IDS:
        return attach(docs, hinted_facts, keys)
    matched, unmatched = (
        docs.join(ids, docs["doc_id"] == ids["doc_id"], how)
        for how in ("left_semi", "left_anti")
    )
    null_cols = {
        field.name: lit(None).cast(field.dataType)
        for field in facts.schema
        if field.name not in keys
    }
    return attach(matched, hinted_facts, keys).union(unmatched.withColumns(null_cols))


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join on ``doc_id`` with a materialised table. ``docs`` is shuffled only if that table is large."""
    return _filter_by_doc_ids(docs, excluded.select("doc_id"), "left_anti")


def keep_documents(docs: DataFrame, included: DataFrame) -> DataFrame:
    """Semi-join on ``doc_id``, returning the rows that ``exclude_documents`` drops."""
    return _filter_by_doc_ids(docs, included.select("doc_id"), "left_semi")


def _filter_by_doc_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    hinted_ids = (
        broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids.hint("merge")
    )
    return docs.join(hinted_ids, docs["doc_id"] == ids["doc_id"], how)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def hash_bucket(n_buckets: int | Column, *keys: Column | str) -> Column:
    """Hash the keys to a deterministic bucket number in ``[0, n_buckets)``."""
    return pmod(xxhash64(*keys), lit(n_buckets)).cast("int")


def choose_group_count(spark: SparkSession, total: int, group_size: int) -> int:
    """Return the group count for ``total`` at ``group_size`` each. Groups shrink up to 16x to keep all cores busy."""
    min_groups = -(-total // group_size)
    max_groups = -(-16 * total // group_size)
    return max(1, min_groups, min(spark.sparkContext.defaultParallelism, max_groups))


def group_by_partition_id(df: DataFrame, number: str, n_groups: int) -> GroupedData:
    """Group by a column of ids below ``n_groups``, assigned to tasks round-robin because hashing would be uneven."""
    n_partitions = min(
        n_groups, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return df.repartitionById(n_partitions, number).groupBy(number)


def compute_sum(df: DataFrame, column: Column | str) -> int:
    """Return the sum of ``column`` over all rows, or 0 if there are none."""
    return df.agg(F.sum(column)).first()[0] or 0


def apply_row_udf(func: Callable, return_type: str, *columns: Column | str) -> Column:
    """Apply a plain Python function to each row's values through an Arrow-batched UDF."""
    arrow_return_type = arrow_type(return_type)

    def evaluate_batch(*batch: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *(values.to_pylist() for values in batch))),
            arrow_return_type,
        )

    return arrow_udf(evaluate_batch, return_type)(*columns)
