"""The master table: one row per closed order with its input columns, label and all derived features."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from duecast.config import (
    APPROVAL_TS_COL,
    CALENDAR,
    DELIVERED_TS_COL,
    LABEL_COL,
    ESTIMATED_DELIVERY_COL,
    SHIPPED_TS_COL,
    SplitCalendar,
)
from duecast.features import formulas
from duecast.features.history import with_delivery_history, with_purchase_history
from duecast.features.rules import DEFAULT_FEATURE_CONFIG, FeatureConfig
from duecast.functions.expressions import percent
from duecast.operators.concurrency import run_concurrently
from duecast.operators.quantiles import exact_median
from duecast.orders.outcomes import (
    label_closed_orders,
    label_closed_and_open_orders,
    late_pct,
    outcome_counts,
)
from duecast.orders.views import build_order_table
from duecast.sources.storage import materialize
from duecast.sources.tables import Tables

# Descriptive columns not used for modelling, and intermediate columns needed only to derive features.
_DESCRIPTIVE_COLUMNS = (
    "customer_id",
    "order_status",
    SHIPPED_TS_COL,
    DELIVERED_TS_COL,
    "customer_zip_code_prefix",
    "customer_city",
    "seller_zip_code_prefix",
    "review_score",
    "delay_days",
)
_INTERMEDIATE_COLUMNS = (
    APPROVAL_TS_COL,
    ESTIMATED_DELIVERY_COL,
    "main_seller_id",
    "approval_hours_raw",
)
OPTIONAL_COLUMNS = (*_DESCRIPTIVE_COLUMNS, *_INTERMEDIATE_COLUMNS)


@dataclass(frozen=True)
class Baselines:
    """Dataset-level statistics used to scale and impute features. Each is None if there are no orders."""

    median_approval_hours: float | None
    late_rate: float | None
    max_risk_points: float | None

    @classmethod
    def fit(
        cls, closed_orders: DataFrame, rules: FeatureConfig = DEFAULT_FEATURE_CONFIG
    ) -> Baselines:
        """Compute the baselines from closed orders. Pass only training orders to avoid leakage from later periods."""
        median_hours = median_approval_hours(closed_orders)
        features_df = closed_orders.withColumns(
            order_feature_exprs(median_hours, rules)
        )
        stats_df = features_df.agg(
            avg(LABEL_COL), F.max(formulas.weighted_risk_sum(rules.risk_weights))
        )
        return cls(median_hours, *stats_df.collect()[0])


def median_approval_hours(closed_orders: DataFrame) -> float | None:
    """Return the exact median number of hours between purchase and payment approval."""
    return exact_median(
        closed_orders.select(formulas.approval_hours().alias("hours")), "hours"
    )


def order_feature_exprs(
    median_hours: float | None, rules: FeatureConfig = DEFAULT_FEATURE_CONFIG
) -> formulas.FeatureExprs:
    """Return the calendar, promised days, approval, route, product and payment features in master table column order."""
    return (
        formulas.calendar(rules)
        | formulas.promised_days_features(rules)
        | formulas.approval_features(median_hours, rules)
        | formulas.route(rules)
        | formulas.product(rules)
        | formulas.payment(rules)
    )


def derived_feature_exprs(
    baselines: Baselines, rules: FeatureConfig = DEFAULT_FEATURE_CONFIG
) -> formulas.FeatureExprs:
    """Return all feature expressions for a closed order. Requires the ``past_orders`` and ``past_late`` columns."""
    return (
        order_feature_exprs(baselines.median_approval_hours, rules)
        | formulas.seller_history_features(baselines.late_rate, rules)
        | formulas.risk_features(
            formulas.weighted_risk_sum(rules.risk_weights), baselines.max_risk_points
        )
    )


@dataclass(frozen=True)
class MasterTable:
    """The master rows and their baselines, which must be reused for new orders to keep features comparable."""

    rows: DataFrame
    baselines: Baselines

    def stored(self) -> MasterTable:
        """Return a copy materialized in scratch storage, for jobs that scan the table several times."""
        return MasterTable(materialize(self.rows, "master"), self.baselines)


def build_master(
    closed_orders: DataFrame,
    rules: FeatureConfig = DEFAULT_FEATURE_CONFIG,
    baselines: Baselines | None = None,
    known_outcomes_only: bool = False,
    until: Column | None = None,
) -> MasterTable:
    """Build the master table from the closed orders of an order table, either joined from raw tables or extracted.

    The input is materialized once; the baselines then require a few narrow scans and the features one shuffle.
    ``known_outcomes_only`` limits seller history to orders that had been delivered at purchase time.
    ``until`` is an upper-bound predicate on purchase time; later rows are excluded but still count towards the baselines.
    The input may include open orders with a null label. They get features but do not affect those of other rows.
    """
    closed_orders = materialize(closed_orders, "closed-orders")
    history_fn = with_delivery_history if known_outcomes_only else with_purchase_history
    fitted_baselines, orders_with_history = run_concurrently(
        closed_orders.sparkSession,
        lambda: baselines
        or Baselines.fit(closed_orders.where(isnotnull(LABEL_COL)), rules),
        lambda: history_fn(
            closed_orders if until is None else closed_orders.where(until)
        ),
    )
    master_df = orders_with_history.withColumns(
        derived_feature_exprs(fitted_baselines, rules)
    )
    return MasterTable(master_df.drop("past_orders", "past_late"), fitted_baselines)


def select_modelling_inputs(tables: Tables, also: Collection[str] = ()) -> DataFrame:
    """Return closed orders with only the columns needed to derive features, plus any listed in ``also``."""
    closed_orders = label_closed_orders(
        build_order_table(tables, with_reviews="review_score" in also)
    )
    return closed_orders.drop(
        *(name for name in _DESCRIPTIVE_COLUMNS if name not in also)
    )


def build_modelling_master(
    tables: Tables, also: Collection[str] = (), until: Column | None = None
) -> MasterTable:
    """Build the master table, pruning columns that no statistic or model uses to reduce storage and shuffle size."""
    master = build_master(select_modelling_inputs(tables, also), until=until)
    return MasterTable(
        master.rows.drop(*(name for name in _INTERMEDIATE_COLUMNS if name not in also)),
        master.baselines,
    )


def build_open_order_features(tables: Tables, also: Collection[str] = ()) -> DataFrame:
    """Build the master table features for open orders, using baselines and seller history from closed orders."""
    orders = label_closed_and_open_orders(
        build_order_table(tables, with_reviews="review_score" in also)
    )
    master = build_master(
        orders.drop(*(name for name in _DESCRIPTIVE_COLUMNS if name not in also))
    )
    if master.baselines.late_rate is None:
        raise ValueError("Open orders cannot be measured without any closed ones")
    return master.rows.where(isnull(LABEL_COL))


def get_train_rows(tables: Tables, calendar: SplitCalendar = CALENDAR) -> DataFrame:
    """Return the train split of the modelling master table."""
    return build_modelling_master(
        tables, until=calendar.until_end_of("train")
    ).rows.where(calendar.within("train"))


def profile_master(master_df: DataFrame) -> DataFrame:
    """Return a one-row data quality profile: shape, duplicate keys, late rate, highest null rate and risk score range."""
    # Counting distinct keys in the same aggregate would shuffle one counter per column for every order.
    n_distinct_keys = master_df.agg(count_distinct("order_id")).scalar()
    non_null_counts = [
        struct(count(name).alias("n_values"), lit(name).alias("name"))
        for name in master_df.columns
    ]
    stats_df = master_df.agg(
        *outcome_counts(),
        array_min(array(*non_null_counts)).alias("emptiest"),
        F.min("risk_score").alias("min_risk_score"),
        F.max("risk_score").alias("max_risk_score"),
    )
    n_rows = col("n_orders")
    return stats_df.select(
        n_rows.alias("n_rows"),
        lit(len(master_df.columns)).alias("n_columns"),
        (n_rows - n_distinct_keys).alias("n_duplicate_orders"),
        late_pct(),
        percent(n_rows - col("emptiest.n_values"), n_rows).alias("worst_null_pct"),
        when(n_rows > 0, col("emptiest.name")).alias("worst_null_column"),
        "min_risk_score",
        "max_risk_score",
    )
