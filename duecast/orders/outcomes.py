"""Order eligibility rules, late-delivery labels and exclusion counts."""

from __future__ import annotations

from functools import reduce
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from duecast.config import (
    CALENDAR,
    DELIVERED_TS_COL,
    LABEL_COL,
    ESTIMATED_DELIVERY_COL,
    PURCHASE_TS_COL,
    SPLITS,
    SplitCalendar,
)
from duecast.functions.dates import days_between, moment
from duecast.functions.expressions import flag, percent
from duecast.orders.views import parse_dates

OPEN_STATUSES = ("created", "invoiced", "processing", "shipped")


def is_late() -> Column:
    """Return a predicate matching orders labelled as late."""
    return col(LABEL_COL) == 1


def outcome_counts() -> list[Column]:
    """Return the ``n_orders`` and ``n_late`` aggregates used to compute late rates."""
    return [count("*").alias("n_orders"), count_if(is_late()).alias("n_late")]


def outcome_totals() -> list[Column]:
    """Return aggregates that sum ``n_orders`` and ``n_late`` over pre-aggregated rows."""
    return [F.sum("n_orders").alias("n_orders"), F.sum("n_late").alias("n_late")]


def late_pct(otherwise: float | None = None) -> Column:
    """Return ``n_late`` as a percentage of ``n_orders``."""
    return percent(col("n_late"), col("n_orders"), otherwise).alias("late_pct")


def label_closed_orders(orders: DataFrame) -> DataFrame:
    """Filter to delivered orders with valid dates and add ``is_late_delivery`` and ``delay_days``.

    The label compares timestamps, not dates: an order delivered an hour after its estimate is late, with a delay
    of 0 days. Date columns may be strings or timestamps, and ``orders`` may be a streaming DataFrame. Without a
    status column, all orders are treated as delivered.
    """
    return parse_dates(orders).where(_is_closed(orders)).withColumns(_outcome_columns())


def label_closed_and_open_orders(orders: DataFrame) -> DataFrame:
    """Label orders as ``label_closed_orders`` does, but also keep open orders, with null outcome columns.

    Open orders must have a purchase timestamp and an estimated delivery date.
    """
    is_open = col("order_status").isin(*OPEN_STATUSES) & isnull(DELIVERED_TS_COL)
    valid_df = parse_dates(orders).where(
        _is_closed(orders)
        | is_open & isnotnull(PURCHASE_TS_COL) & isnotnull(ESTIMATED_DELIVERY_COL)
    )
    return valid_df.withColumns(
        {name: when(~is_open, value) for name, value in _outcome_columns().items()}
    )


def with_split(orders: DataFrame, calendar: SplitCalendar = CALENDAR) -> DataFrame:
    """Add the ``split`` column, which is null for orders outside the calendar."""
    return orders.withColumn("split", calendar.split_name())


def filter_to_splits(
    orders: DataFrame, calendar: SplitCalendar = CALENDAR
) -> DataFrame:
    """Add the ``split`` column and drop orders that belong to no split."""
    return with_split(orders, calendar).where("split IS NOT NULL")


def is_uncensored(calendar: SplitCalendar = CALENDAR) -> Column:
    """Return a predicate matching recent orders that were due by the end of the calendar, so their labels are reliable."""
    return (col(PURCHASE_TS_COL) >= moment(calendar.censored_from)) & (
        col(ESTIMATED_DELIVERY_COL) <= moment(calendar.live[1])
    )


def exclusion_funnel(
    orders: DataFrame, calendar: SplitCalendar = CALENDAR
) -> DataFrame:
    """Count the orders removed and remaining after each exclusion rule, including censoring, in one scan."""
    rules = {
        **_closing_rules(orders),
        "censored": col(PURCHASE_TS_COL) < moment(calendar.censored_from),
    }
    remaining_counts = [
        count_if(predicate)
        for predicate in accumulate(rules.values(), and_, initial=lit(True))
    ]
    steps = [
        struct(
            lit(step_no).alias("step_no"),
            lit(reason).alias("reason"),
            (remaining_counts[step_no - 1] - remaining_counts[step_no]).alias(
                "n_removed"
            ),
            remaining_counts[step_no].alias("n_remaining"),
        )
        for step_no, reason in enumerate(rules, 1)
    ]
    return parse_dates(orders).agg(array(*steps).alias("steps")).select(inline("steps"))


def split_summary(
    closed_orders: DataFrame, calendar: SplitCalendar = CALENDAR
) -> DataFrame:
    """Return the size, late rate and on-time to late ratio of each split, including empty splits."""
    split_aggs = [
        struct(
            lit(split).alias("split"),
            count_if(calendar.within(split)).alias("n_orders"),
            count_if(calendar.within(split) & is_late()).alias("n_late"),
        )
        for split in SPLITS
    ]
    counts_df = closed_orders.agg(array(*split_aggs).alias("splits")).select(
        inline("splits")
    )
    n_on_time = col("n_orders") - col("n_late")
    imbalance = n_on_time / greatest("n_late", lit(1))
    return counts_df.select(
        "*",
        n_on_time.alias("n_on_time"),
        late_pct(otherwise=0.0),
        imbalance.alias("imbalance"),
    )


def _is_closed(orders: DataFrame) -> Column:
    return reduce(and_, _closing_rules(orders).values())


def _outcome_columns() -> dict[str, Column]:
    return {
        LABEL_COL: flag(col(DELIVERED_TS_COL) > col(ESTIMATED_DELIVERY_COL)),
        "delay_days": days_between(ESTIMATED_DELIVERY_COL, DELIVERED_TS_COL),
    }


def _closing_rules(orders: DataFrame) -> dict[str, Column]:
    """Map each exclusion reason to the predicate an order must satisfy to be kept, in funnel order."""
    return {
        "no_delivery": col(DELIVERED_TS_COL).isNotNull(),
        "no_promise": col(ESTIMATED_DELIVERY_COL).isNotNull(),
        "illogical_dates": col(DELIVERED_TS_COL) >= col(PURCHASE_TS_COL),
        "not_delivered": (
            col("order_status") == "delivered"
            if "order_status" in orders.columns
            else lit(True)
        ),
    }
