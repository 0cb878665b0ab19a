"""Streaming queries that process all available files in a data directory and then stop.

When rerun with the same ``output_dir``, each query reads only the files added since its last run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duecast.scoring.decisions import PRODUCTION_VERSION
from duecast.scoring.saved import load_saved_model
from duecast.sources.storage import resolve_output_folder
from duecast.sources.tables import Tables
from duecast.streaming import jobs


def quote_scoring_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    version: str = PRODUCTION_VERSION,
) -> DataFrame:
    """Return exactly one decision per valid quote, deduplicating resent requests however late they arrive."""
    tables = Tables(spark, data_dir)
    model = load_saved_model(tables["model_bundles"], version)
    return jobs.build_quote_decisions_job(
        tables.stream("quote_requests"), model, resolve_output_folder(spark, output_dir)
    ).catch_up()


def latest_scores_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the latest score per order and model, even when rescores and retries arrive out of order."""
    scores_df = Tables(spark, data_dir).stream("model_scores")
    return jobs.latest_scores(
        scores_df, resolve_output_folder(spark, output_dir)
    ).catch_up()


def seller_totals_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each seller's running order count and late rate, for use in scoring their next order."""
    tables = Tables(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir)
    return jobs.seller_totals(
        tables.stream("shop_orders"), tables["order_items"], output_path
    ).catch_up()


def sliding_late_rate_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window_days: int = jobs.WINDOW_DAYS,
) -> DataFrame:
    """Return the late rate over a window that slides by one purchase day, for drift monitoring."""
    orders_df = Tables(spark, data_dir).stream("shop_orders")
    return jobs.sliding_late_rate(
        orders_df, resolve_output_folder(spark, output_dir), window_days
    ).catch_up()
