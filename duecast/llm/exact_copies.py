"""Exact deduplication using a tree merge of sorted digest runs, implemented with built-in DataFrame functions only.

Each input partition is a leaf holding one run of digests. In round ``k`` of a binomial tree, run IDs are rounded down
to a multiple of ``fan_in ** k`` and runs with the same ID are merged. Runs are bucketed by digest prefix, so even the
root merge is distributed across all tasks. Each text has one entry per run, so a merge sees at most ``fan_in``
entries for it, no matter how many duplicates it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    lower,
    rank,
    regexp_replace,
    row_number,
    sha2,
    spark_partition_id,
    substring,
    unhex,
    xxhash64,
)

from duecast.llm.tables import attach, stored, unique_column_name

# Guard against SHA-256 collisions: the length and an independent hash must also match.
_DEDUP_KEYS = ["digest", "n_bytes", "witness"]
_LANE_BYTES = 2


def find_exact_duplicate_groups(docs: DataFrame, fan_in: int = 8) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Texts are compared after collapsing consecutive ASCII whitespace to one space; null text is treated as empty.
    The smallest ID in each group is kept. Repeated rows are each counted and get the same result. Rows with a null ID
    are counted but never kept, so a group containing only such rows has a null ``keep_id``.
    Texts are never truncated, empty input returns no rows, and other columns are ignored.
    """
    if fan_in < 2:
        raise ValueError("A merge takes at least two runs")
    text = col("text")
    digests = stored(
        docs.select(
            col("doc_id").alias("doc_id"),
            normalize_whitespace(text).cast("binary").alias("text"),
        ).select(
            "doc_id",
            spark_partition_id().alias("run"),
            unhex(sha2(text, 256)).alias("digest"),
            length(text).alias("n_bytes"),
            xxhash64(text).alias("witness"),
        )
    )
    leaf_runs = digests.groupBy("run", *_DEDUP_KEYS).agg(
        F.min("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    max_run_id = digests.agg(F.max("run")).first()[0] or 0
    runs, stride = leaf_runs, 1
    while stride <= max_run_id:
        stride *= fan_in
        runs = _merge_sorted_runs(
            runs.withColumn("run", col("run") - col("run") % stride)
        )

    # Join the merged groups back through the leaf runs so that a large group does not skew a single task.
    duplicate_groups = runs.where(col("group_size") > 1).drop("run")
    groups_by_run = leaf_runs.select("run", *_DEDUP_KEYS).join(
        duplicate_groups, _DEDUP_KEYS
    )
    keep_id = coalesce("keep_id", "doc_id")
    return attach(digests, groups_by_run, ["run", *_DEDUP_KEYS]).select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        coalesce(col("doc_id") == keep_id, lit(False)).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, fan_in: int = 8) -> DataFrame:
    """Return the rows that ``find_exact_duplicate_groups`` marks as kept, with all their original columns."""
    keep_col = unique_column_name(docs, "stays")
    kept_df = (
        find_exact_duplicate_groups(docs, fan_in)
        .where("kept")
        .select("doc_id", "text_sha256", col("kept").alias(keep_col))
    )
    join_keys = {
        "doc_id": col("doc_id"),
        "text_sha256": sha2(normalize_whitespace(col("text")), 256),
    }
    return (
        attach(docs, kept_df.distinct(), join_keys).where(col(keep_col)).drop(keep_col)
    )


def normalize_whitespace(text: Column) -> Column:
    """Collapse consecutive ASCII whitespace to one space. Single spaces, the common case, are not rewritten."""
    return regexp_replace(coalesce(text, lit("")), r"\s(?:\s+|(?<! ))", " ")


def _merge_sorted_runs(runs: DataFrame) -> DataFrame:
    """Merge entries with the same run ID in digest order, keeping one entry per text with its smallest ID."""
    digest_window = Window.partitionBy("run", "lane").orderBy(*_DEDUP_KEYS)
    duplicates_window = digest_window.rangeBetween(Window.currentRow, Window.currentRow)
    merged = runs.withColumn("lane", substring("digest", 1, _LANE_BYTES)).select(
        "run",
        *_DEDUP_KEYS,
        F.min("keep_id").over(duplicates_window).alias("keep_id"),
        F.sum("group_size").over(duplicates_window).alias("group_size"),
        (row_number().over(digest_window) == rank().over(digest_window)).alias(
            "is_first"
        ),
    )
    return merged.where("is_first").drop("is_first")
