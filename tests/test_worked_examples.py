"""Test feature and scoring formulas against hand-calculated results for synthetic orders and quotes."""

from __future__ import annotations

from datetime import datetime, timedelta

from duecast.config import APPROVAL_TS_COL, LABEL_COL, PURCHASE_TS_COL
from duecast.features import formulas
from duecast.features.history import late_rate, with_purchase_history
from duecast.features.master import median_approval_hours
from duecast.operators.frames import create_local_df, union_by_name
from duecast.scoring import decisions, form
from duecast.sources.schemas import SCHEMAS

MONDAY = datetime(2018, 1, 8)


def column(df, name: str) -> list:
    return [row[name] for row in df.collect()]


def test_boundary_hour_falls_in_earlier_bin(spark):
    rows = [(MONDAY.replace(hour=hour),) for hour in (6, 7, 14, 15, 18, 19)]
    orders_df = create_local_df(spark, rows, f"{PURCHASE_TS_COL} timestamp_ntz")
    assert column(orders_df.withColumns(formulas.calendar()), "bin_hora") == [
        0,
        1,
        1,
        2,
        2,
        3,
    ]


def test_approval_features_are_relative_to_median_approval_time(spark):
    rows = [
        (MONDAY, hours and MONDAY + timedelta(hours=hours)) for hours in (1, 2, 8, None)
    ]
    orders_df = create_local_df(
        spark, rows, f"{PURCHASE_TS_COL} timestamp_ntz, {APPROVAL_TS_COL} timestamp_ntz"
    )
    features_df = orders_df.withColumns(
        formulas.approval_features(median_approval_hours(orders_df))
    )
    actual = features_df.select(
        "approval_ratio", "approval_bin", "approval_delay_flag"
    ).collect()
    assert actual == [(0.5, 0, 0), (1, 1, 0), (4, 2, 1), (1, 1, 0)]


def test_null_customer_and_seller_states_count_as_interstate(spark):
    order_df = create_local_df(
        spark, [(None, None)], "customer_state string, seller_state string"
    )
    assert order_df.withColumns(formulas.route()).select(
        "same_state", "interstate_flag"
    ).first() == (0, 1)


def test_order_without_items_gets_default_product_and_freight_features(spark):
    numeric_cols = [
        f"{agg}_{dimension}_cm"
        for agg in ("avg", "max")
        for dimension in ("length", "height", "width")
    ]
    numeric_cols += [
        f"total_{name}" for name in ("weight_g", "items", "price", "freight", "payment")
    ]
    numeric_cols += ["avg_weight_g", "unique_sellers", "max_installments"]
    schema = ", ".join(
        [
            *(f"{name} double" for name in numeric_cols),
            "main_category string",
            "main_payment_type string",
        ]
    )
    order_df = create_local_df(spark, [[None] * (len(numeric_cols) + 2)], schema)
    feature_cols = (
        "volume_cm3",
        "density_gcm3",
        "logistic_complexity",
        "freight_ratio",
        "freight_category",
    )
    assert order_df.withColumns(formulas.product() | formulas.payment()).select(
        *feature_cols
    ).first() == (0, None, 2, 0, 1)


def test_seller_without_history_falls_back_to_global_late_rate(spark):
    rows = [
        (order_id, MONDAY + timedelta(order_id), *order)
        for order_id, order in enumerate([(7, 1), (7, 0), (7, 0), (None, 0)])
    ]
    orders_df = create_local_df(
        spark,
        rows,
        f"order_id long, {PURCHASE_TS_COL} timestamp_ntz, main_seller_id long, {LABEL_COL} int",
    )
    features_df = (
        with_purchase_history(orders_df)
        .withColumns(formulas.seller_history_features(late_rate(orders_df)))
        .orderBy("order_id")
    )
    actual = features_df.select(
        "seller_late_rate_hist", "seller_total_orders_hist"
    ).collect()
    assert actual == [(0.25, 0), (1, 1), (0.5, 2), (0.25, 0)]


def test_risk_score_and_buffer_days_for_typical_quote_in_complex_category(spark):
    quote_df = spark.sql("""
        SELECT 1L quote_id, 'SP' customer_state, 'SP' seller_state, 15 estimated_delivery_days, 1 total_items,
            1 unique_sellers, 500D total_weight_g, 5000D volume_cm3, 'air_conditioning' main_category,
            'credit_card' main_payment_type, 1 max_installments, 1 payment_methods, 150D total_price, 20D total_freight,
            170D total_payment, 0 purchase_weekday, 14 purchase_hour, 3 purchase_month
    """)
    features_df = form.build_form_features(
        form.filter_valid_quotes(
            union_by_name(
                [create_local_df(spark, [], SCHEMAS["quote_requests"]), quote_df]
            )
        )
    )
    assert features_df.select("risk_score", decisions.buffer_days()).first() == (
        4.67,
        3,
    )


def test_boundary_probability_falls_in_higher_tier(spark):
    scored_df = create_local_df(
        spark, [(p,) for p in (0.349, 0.35, 0.649, 0.65)], "probability double"
    )
    assert column(scored_df.select(*decisions.decision_columns(0.5)), "tier") == [
        "low",
        "medium",
        "medium",
        "high",
    ]
