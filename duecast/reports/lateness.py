"""Late rates overall, by segment and over time. Each report is one aggregation of closed orders."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from operator import le

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    lit,
    nullif,
    row_number,
    weekday,
)

from duecast.config import DEFAULT_COST_MODEL, LABEL_COL, PURCHASE_TS_COL, CostModel
from duecast.features import formulas
from duecast.features.rules import DEFAULT_FEATURE_CONFIG, FeatureConfig
from duecast.functions.dates import year_month
from duecast.functions.expressions import band
from duecast.operators.frames import create_local_df, union_by_name
from duecast.orders.outcomes import late_pct, outcome_counts, outcome_totals

ALL_MONTHS = "all"
# Dashboard-specific reporting periods as (last month, name) pairs. Later months are "live".
REPORTING_PERIODS = (("2018-05", "train"), ("2018-06", "val"), ("2018-07", "backtest"))
# Inclusive date range of the months in which the late rate peaked.
STRESS_PERIOD = (date(2018, 2, 1), date(2018, 3, 31))


def executive_kpis(
    closed_orders_df: DataFrame,
    cost_model: CostModel = DEFAULT_COST_MODEL,
    config: FeatureConfig = DEFAULT_FEATURE_CONFIG,
) -> DataFrame:
    """Compute order volume, late rate, peak-season orders and potential savings at the planned recall."""
    n_peak_season = count_if(F.month(PURCHASE_TS_COL).isin(*config.peak_months)).alias(
        "n_peak_season"
    )
    potential_saving = floor(
        col("n_late") * (cost_model.saving_per_catch * cost_model.planning_recall)
    ).cast("bigint")
    totals_df = closed_orders_df.agg(*outcome_counts(), n_peak_season)
    return totals_df.select(
        "n_orders",
        "n_late",
        late_pct(),
        "n_peak_season",
        potential_saving.alias("potential_saving"),
    )


def ranked_late_rates(
    closed_orders_df: DataFrame, dimensions: Mapping[str, str]
) -> DataFrame:
    """Compute the late rate per ``segment`` of several dimensions in one scan, ranked descending within each dimension.

    ``dimensions`` maps each dimension name to its grouping column. Null segments are excluded.
    """
    rank_window = Window.partitionBy("dimension").orderBy(desc("late_pct"), "segment")
    return (
        closed_orders_df.select(
            LABEL_COL,
            *(
                col(column).cast("string").alias(name)
                for name, column in dimensions.items()
            ),
        )
        .unpivot(LABEL_COL, list(dimensions), "dimension", "segment")
        .where("segment IS NOT NULL")
        .groupBy("dimension", "segment")
        .agg(*outcome_counts())
        .select("*", late_pct())
        .withColumn("rank_no", row_number().over(rank_window))
    )


def late_rate_by_segment(
    orders_df: DataFrame, config: FeatureConfig = DEFAULT_FEATURE_CONFIG
) -> DataFrame:
    """Compute the late rate by destination risk, weekday and state, given closed orders with a ``customer_state``."""
    enriched_df = orders_df.withColumns(
        {
            **formulas.destination_features(config),
            "purchase_weekday": weekday(PURCHASE_TS_COL),
        }
    )
    dimensions = ("region_risk_score", "purchase_weekday", "customer_state")
    return ranked_late_rates(enriched_df, {name: name for name in dimensions})


def worst_states(orders_df: DataFrame, max_customer_states: int = 20) -> DataFrame:
    """Rank states by late rate, returning the top customer states and all seller states."""
    return (
        ranked_late_rates(
            orders_df, {"customer": "customer_state", "seller": "seller_state"}
        )
        .where((col("dimension") == "seller") | (col("rank_no") <= max_customer_states))
        .withColumnsRenamed({"dimension": "side", "segment": "state_code"})
        .drop("n_late")
    )


def monthly_late_rate(
    closed_orders_df: DataFrame,
    min_orders: int = 51,
    periods: Sequence[tuple[str, str]] = REPORTING_PERIODS,
) -> DataFrame:
    """Compute volume and late rate for each month with at least ``min_orders`` orders, plus a grand total row."""
    monthly_df = closed_orders_df.groupBy(
        year_month(PURCHASE_TS_COL).alias("month")
    ).agg(*outcome_counts())
    exploded_df = monthly_df.withColumn(
        "year_month", explode(array("month", lit(ALL_MONTHS)))
    )
    zero_total_df = create_local_df(
        closed_orders_df.sparkSession,
        [(ALL_MONTHS, 0, 0)],
        "year_month string, n_orders long, n_late long",
    )
    month = nullif("year_month", lit(ALL_MONTHS))
    return (
        union_by_name([exploded_df, zero_total_df])
        .groupBy("year_month")
        .agg(*outcome_totals())
        .where(month.isNull() | (col("n_orders") >= min_orders))
        .select(
            "year_month",
            band(month, le, periods, otherwise="live").alias("period_name"),
            "n_orders",
            late_pct(),
        )
    )


def monthly_trends(
    orders_df: DataFrame, config: FeatureConfig = DEFAULT_FEATURE_CONFIG
) -> DataFrame:
    """Compute monthly volume, mean distance and mean promised days, which commonly drive changes in the late rate."""
    return (
        orders_df.withColumns(
            formulas.destination_features(config)
            | formulas.promised_days_features(config)
        )
        .groupBy(year_month(PURCHASE_TS_COL).alias("year_month"))
        .agg(
            count("*").alias("n_orders"),
            avg("distance_km").alias("avg_distance_km"),
            avg("estimated_delivery_days").alias("avg_promised_days"),
        )
    )
