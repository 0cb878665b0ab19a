"""Queries that build feature groups and the master table from a data directory. Each reads only the tables it needs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from duecast.config import (
    APPROVAL_TS_COL,
    DELIVERED_TS_COL,
    LABEL_COL,
    ESTIMATED_DELIVERY_COL,
    PURCHASE_TS_COL,
)
from duecast.features import formulas, history, master
from duecast.features.rules import DEFAULT_FEATURE_CONFIG
from duecast.functions.expressions import alias_columns
from duecast.operators.concurrency import run_concurrently
from duecast.orders import views
from duecast.orders.outcomes import label_closed_orders
from duecast.sources.storage import materialize, reliable_checkpoint
from duecast.sources.tables import Tables


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekday, hour, season and holiday features for each closed order."""
    return label_closed_orders(Tables(spark, data_dir)["shop_orders"]).select(
        "order_id", *alias_columns(formulas.calendar())
    )


def promise_approval_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return promised delivery days and payment approval time relative to the median for each closed order."""
    closed_orders = reliable_checkpoint(
        label_closed_orders(Tables(spark, data_dir)["shop_orders"]).select(
            "order_id", PURCHASE_TS_COL, APPROVAL_TS_COL, ESTIMATED_DELIVERY_COL
        )
    )
    approval_exprs = formulas.approval_features(
        master.median_approval_hours(closed_orders)
    )
    return closed_orders.select(
        "order_id", *alias_columns(formulas.promised_days_features() | approval_exprs)
    )


def route_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return destination risk, distance and route flags for each closed order."""
    tables = Tables(spark, data_dir)
    return views.with_route(label_closed_orders(tables["shop_orders"]), tables).select(
        "order_id", *alias_columns(formulas.route())
    )


def product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return size, weight, cart and category features for each closed order."""
    tables = Tables(spark, data_dir)
    items = views.aggregate_items(
        tables["order_items"], tables["products"], tables["category_names"]
    )
    orders = label_closed_orders(tables["shop_orders"]).join(items, "order_id", "left")
    return orders.select("order_id", *alias_columns(formulas.product()))


def payment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return freight and payment features for each closed order."""
    tables = Tables(spark, data_dir)
    orders = (
        label_closed_orders(tables["shop_orders"])
        .join(
            views.aggregate_items(tables["order_items"], tables["products"]),
            "order_id",
            "left",
        )
        .join(views.aggregate_payments(tables["order_payments"]), "order_id", "left")
    )
    return orders.select("order_id", *alias_columns(formulas.payment()))


def seller_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main seller's order count and late rate over all earlier purchases for each closed order."""
    return _build_seller_history_features(
        Tables(spark, data_dir), history.with_purchase_history, PURCHASE_TS_COL
    )


def seller_history_known_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time seller history, counting only orders delivered before the purchase to avoid label leakage."""
    return _build_seller_history_features(
        Tables(spark, data_dir),
        history.with_delivery_history,
        PURCHASE_TS_COL,
        DELIVERED_TS_COL,
    )


def risk_score_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule-based risk score (0 to 10) and two interaction features for each closed order."""
    closed_orders = materialize(
        master.select_modelling_inputs(Tables(spark, data_dir)), "closed-orders"
    )
    baselines = master.Baselines.fit(closed_orders)
    risk_exprs = formulas.risk_features(
        formulas.weighted_risk_sum(DEFAULT_FEATURE_CONFIG.risk_weights),
        baselines.max_risk_points,
    )
    return closed_orders.withColumns(
        master.order_feature_exprs(baselines.median_approval_hours)
    ).select("order_id", *alias_columns(risk_exprs))


def master_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a data quality profile of the master table for review before training."""
    closed_orders = label_closed_orders(
        views.build_order_table(Tables(spark, data_dir))
    )
    return master.profile_master(master.build_master(closed_orders).rows)


def _build_seller_history_features(
    tables: Tables, history_fn: Callable[[DataFrame], DataFrame], *timestamp_cols: str
) -> DataFrame:
    closed_orders = label_closed_orders(tables["shop_orders"]).select(
        "order_id", LABEL_COL, *timestamp_cols
    )
    orders_with_seller = reliable_checkpoint(
        closed_orders.join(
            views.main_sellers(tables["order_items"]), "order_id", "left"
        )
    )
    orders_with_history, overall_late_rate = run_concurrently(
        tables.spark,
        lambda: history_fn(orders_with_seller),
        lambda: history.late_rate(orders_with_seller),
    )
    return orders_with_history.select(
        "order_id",
        "main_seller_id",
        *alias_columns(formulas.seller_history_features(overall_late_rate)),
    )
