"""Seller history as of each order's purchase time.

Both variants compute running sums per seller in time order, split into evenly sized ranges so that a skewed seller
key is spread over many tasks. The input is scanned several times, so it should be materialized first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    isnotnull,
    posexplode,
    when,
    zeroifnull,
)

from duecast.config import DELIVERED_TS_COL, LABEL_COL, PURCHASE_TS_COL
from duecast.operators.running import with_running_sums


def late_rate(closed: DataFrame) -> float | None:
    """Return the overall fraction of late orders, used as the default for sellers with no history."""
    return closed.agg(avg(LABEL_COL)).collect()[0][0]


def with_purchase_history(closed: DataFrame) -> DataFrame:
    """Add ``past_orders`` and ``past_late`` over the main seller's earlier orders, even if undelivered at purchase time."""
    increments = _seller_history_increments()
    running_totals = with_running_sums(
        closed, ["main_seller_id"], [PURCHASE_TS_COL, "order_id"], increments
    )
    # Orders with a null seller key are unrelated, so they must not count towards each other's history.
    is_seller_null = col("main_seller_id").isNull()
    return running_totals.withColumns(
        {
            name: when(is_seller_null, 0).otherwise(col(name) - increment)
            for name, increment in increments.items()
        }
    )


def with_delivery_history(closed: DataFrame) -> DataFrame:
    """Add point-in-time ``past_orders`` and ``past_late``, counting only orders delivered before this one was placed."""
    # Explode each order into a purchase event and a delivery event. On equal timestamps, purchases sort first.
    delivered = col("delivered")
    events = (
        closed.where("main_seller_id IS NOT NULL")
        .select(
            "order_id",
            "main_seller_id",
            LABEL_COL,
            posexplode(array(PURCHASE_TS_COL, DELIVERED_TS_COL)),
        )
        .withColumnsRenamed({"pos": "delivered", "col": "moment"})
    )
    increments = {
        name: delivered * value for name, value in _seller_history_increments().items()
    }
    running_totals = with_running_sums(
        events, ["main_seller_id"], ["moment", "delivered", "order_id"], increments
    )
    totals_at_purchase = running_totals.where(delivered == 0).select(
        "order_id", *increments
    )
    return closed.join(totals_at_purchase, "order_id", "left").fillna(
        0, list(increments)
    )


def _seller_history_increments() -> dict[str, Column]:
    """Return each order's contribution to its seller's running counts. Unlabeled orders contribute 0."""
    return {
        "past_orders": isnotnull(LABEL_COL).cast("int"),
        "past_late": zeroifnull(LABEL_COL),
    }
