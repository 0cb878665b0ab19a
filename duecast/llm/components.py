"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from duecast.llm.tables import attach, stored


def connected_components(links_df: DataFrame, folder: str | None = None) -> DataFrame:
    """Return ``doc_id`` and ``component_id``, the smallest id in its component, omitting that smallest document itself.

    ``links_df`` holds undirected edges as ``doc_id`` and ``other_id``. The number of iterations is logarithmic in the
    component size. Each step is a min aggregation and a join, so no task has to collect a document's neighbours.
    """
    endpoints = greatest("doc_id", "other_id").alias("high"), least(
        "doc_id", "other_id"
    ).alias("low")
    edges_df = links_df.select(*endpoints).where(col("high") != col("low"))
    while True:
        edges_df = stored(_small_star(stored(_large_star(edges_df), folder)), folder)
        if _is_star_forest(edges_df):
            return edges_df.toDF("doc_id", "component_id")


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy(col("high").alias("node")).agg(F.min("low").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = attach(edges_df, _min_neighbours(edges_df), {"node": col("low")})
    return joined_df.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = attach(edges_df, _min_neighbours(edges_df), {"node": col("high")})
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined_df.select(
        new_high.alias("high"), col("least").alias("low")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check that every node with a smaller neighbour has exactly one edge."""
    endpoints_df = edges_df.select(
        posexplode(array("low", "high")).alias("is_high", "node")
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return nodes_df.where((col("is_high") == 1) & (col("degree") > 1)).count() == 0
