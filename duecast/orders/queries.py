"""Entry points that compute order views and outcomes from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duecast.config import LABEL_COL, PURCHASE_TS_COL
from duecast.orders import outcomes, views
from duecast.sources.tables import Tables


def unified_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order with parsed dates, customer and main seller locations, and mean review score."""
    return views.unified_base(Tables(spark, data_dir))


def item_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item aggregates per order: counts, amounts, weight, dimensions, main seller and main category."""
    tables = Tables(spark, data_dir)
    return views.aggregate_items(
        tables["order_items"], tables["products"], tables["category_names"]
    )


def payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment aggregates per order: amount, installments, number of methods and main method."""
    return views.aggregate_payments(Tables(spark, data_dir)["order_payments"])


def closed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered orders eligible for modelling, with label, delay and split."""
    closed_df = outcomes.label_closed_orders(Tables(spark, data_dir)["shop_orders"])
    return outcomes.with_split(closed_df).select(
        "order_id", PURCHASE_TS_COL, LABEL_COL, "delay_days", "split"
    )


def exclusion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders removed by each exclusion rule, so every dropped order is accounted for."""
    return outcomes.exclusion_funnel(Tables(spark, data_dir)["shop_orders"])


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, late rate and class imbalance of the train, val, backtest and live splits."""
    return outcomes.split_summary(
        outcomes.label_closed_orders(Tables(spark, data_dir)["shop_orders"])
    )
