"""Entry points that build dashboard reports from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duecast.orders.outcomes import label_closed_orders
from duecast.orders.views import filter_by_purchase_date, with_customer, with_route
from duecast.reports import lateness
from duecast.sources.tables import Tables


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline KPIs: orders, late orders, peak-season orders and potential savings."""
    return lateness.executive_kpis(
        label_closed_orders(Tables(spark, data_dir)["shop_orders"])
    )


def late_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late rate by destination risk, purchase weekday and customer state, ranked highest first."""
    tables = Tables(spark, data_dir)
    return lateness.late_rate_by_segment(
        with_customer(
            label_closed_orders(tables["shop_orders"]), tables["shop_customers"]
        )
    )


def monthly_late_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly order volume and late rate, plus a grand total row."""
    return lateness.monthly_late_rate(
        label_closed_orders(Tables(spark, data_dir)["shop_orders"])
    )


def stress_period_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customer and seller states by late rate during the peak in February and March 2018."""
    tables = Tables(spark, data_dir)
    stress_orders_df = filter_by_purchase_date(
        tables["shop_orders"], *lateness.STRESS_PERIOD
    )
    order_items_df = tables["order_items"].join(
        stress_orders_df, "order_id", "left_semi"
    )
    return lateness.worst_states(
        with_route(label_closed_orders(stress_orders_df), tables, order_items_df)
    )


def monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order volume, mean distance and mean promised days per month."""
    tables = Tables(spark, data_dir)
    return lateness.monthly_trends(
        with_customer(
            label_closed_orders(tables["shop_orders"]), tables["shop_customers"]
        )
    )
