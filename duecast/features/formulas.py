"""Order-level feature expressions, grouped into ordered name-to-column mappings for ``withColumns``.

A feature may reference earlier features. Training and quote scoring share these definitions to prevent
training-serving skew. Flags evaluate to 0, never null, when their input is missing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from operator import le

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    dayofmonth,
    element_at,
    greatest,
    lit,
    log1p,
    when,
    zeroifnull,
)

from duecast.config import APPROVAL_TS_COL, ESTIMATED_DELIVERY_COL, PURCHASE_TS_COL
from duecast.features.rules import DEFAULT_FEATURE_CONFIG, FeatureConfig
from duecast.functions.dates import days_between, hours_between
from duecast.functions.expressions import band, clip, flag, round_half_even, safe_divide

FeatureExprs = dict[str, Column]

FRIDAY, SATURDAY = 4, 5
MIN_TYPICAL_APPROVAL_HOURS = 0.1


def calendar(rules: FeatureConfig = DEFAULT_FEATURE_CONFIG) -> FeatureExprs:
    """Return purchase time features, which capture delays due to nights, weekends, holidays and the peak season."""
    weekday = col("purchase_weekday")
    hour = col("purchase_hour")
    month = F.month(PURCHASE_TS_COL)
    day = dayofmonth(PURCHASE_TS_COL)
    holidays = [
        100 * holiday_month + holiday_day
        for holiday_month, holiday_day in rules.holidays
    ]
    return {
        "purchase_weekday": F.weekday(PURCHASE_TS_COL),
        "purchase_hour": F.hour(PURCHASE_TS_COL),
        "bin_hora": band(hour, le, [(6, 0), (14, 1), (18, 2)], otherwise=3),
        "is_weekend": flag(weekday >= SATURDAY),
        "is_off_hours": flag((hour < 8) | (hour >= 18)),
        "high_risk_day": flag(
            (weekday >= SATURDAY) | ((weekday == FRIDAY) & (hour >= 16))
        ),
        "semana_del_mes": ceil(day / 7).cast("int"),
        "is_peak_season": flag(month.isin(*rules.peak_months)),
        "is_festivo": flag((100 * month + day).isin(holidays)),
        "weekday_x_hour": weekday * hour,
    }


def promised_days_features(
    rules: FeatureConfig = DEFAULT_FEATURE_CONFIG,
) -> FeatureExprs:
    """Return features for the number of days between purchase and the estimated delivery date."""
    return {
        "estimated_delivery_days": clip(
            days_between(PURCHASE_TS_COL, ESTIMATED_DELIVERY_COL),
            0,
            rules.max_promise_days,
        ).cast("int"),
        "is_short_promise": flag(
            col("estimated_delivery_days") < rules.short_promise_days
        ),
    }


def approval_hours() -> Column:
    """Return the hours between purchase and payment approval."""
    return hours_between(PURCHASE_TS_COL, APPROVAL_TS_COL)


def approval_features(
    median_hours: float | None, rules: FeatureConfig = DEFAULT_FEATURE_CONFIG
) -> FeatureExprs:
    """Return features for payment approval time relative to the median. A missing ratio is imputed as 1.0."""
    ratio_to_median = col("approval_hours_raw") / max(
        median_hours or 0.0, MIN_TYPICAL_APPROVAL_HOURS
    )
    return {
        "approval_hours_raw": approval_hours(),
        "approval_ratio": coalesce(
            clip(ratio_to_median, 0.0, rules.max_approval_ratio), lit(1.0)
        ),
        "approval_bin": band(
            col("approval_ratio"), le, [(0.5, 0), (2.0, 1)], otherwise=2
        ),
        "approval_delay_flag": flag(col("approval_ratio") > rules.slow_approval_ratio),
    }


def destination_features(rules: FeatureConfig = DEFAULT_FEATURE_CONFIG) -> FeatureExprs:
    """Return region risk and distance for the customer's state. Without coordinates, distance is estimated by region."""
    state = col("customer_state")
    return {
        "region_risk_score": (
            when(state.isin(*rules.remote_states), 3)
            .when(state.isin(*rules.distant_states), 2)
            .otherwise(1)
        ),
        "distance_km": element_at(
            lit(list(rules.region_distances_km)), col("region_risk_score")
        ),
    }


def route(rules: FeatureConfig = DEFAULT_FEATURE_CONFIG) -> FeatureExprs:
    """Return the destination features and flags for the seller-to-customer route."""
    destination_exprs = destination_features(rules)
    seller_state = col("seller_state")
    return {
        "region_risk_score": destination_exprs["region_risk_score"],
        "same_state": flag(col("customer_state") == seller_state),
        "interstate_flag": 1 - col("same_state"),
        "complex_route": flag(
            (col("region_risk_score") == 3) & seller_state.isin(*rules.hub_states)
        ),
        "distance_km": destination_exprs["distance_km"],
        "is_long_distance": flag(col("distance_km") > rules.long_distance_km),
    }


def product(rules: FeatureConfig = DEFAULT_FEATURE_CONFIG) -> FeatureExprs:
    """Return size, weight, cart and shipping complexity features."""
    category = col("main_category")
    return {
        "volume_cm3": zeroifnull(
            col("avg_length_cm") * col("avg_height_cm") * col("avg_width_cm")
        ),
        "density_gcm3": safe_divide(
            col("total_weight_g"), col("volume_cm3"), otherwise=None
        ),
        "max_dimension_cm": greatest("max_length_cm", "max_height_cm", "max_width_cm"),
        "has_oversized_item": flag(col("max_dimension_cm") > rules.oversized_cm),
        "is_heavy": flag(col("avg_weight_g") > rules.heavy_g),
        "logistic_complexity": (
            when(category.isin(*rules.hard_categories), 3)
            .when(category.isin(*rules.easy_categories), 1)
            .otherwise(2)
        ),
        "carrito_complejo": flag(col("total_items") > rules.simple_cart_items),
        "tiene_varios_vendedores": flag(col("unique_sellers") > 1),
        "log_total_weight": log1p(zeroifnull("total_weight_g")),
        "log_volume_cm3": log1p("volume_cm3"),
    }


def payment(rules: FeatureConfig = DEFAULT_FEATURE_CONFIG) -> FeatureExprs:
    """Return price, freight and payment method features."""
    price = col("total_price")
    freight = col("total_freight")
    return {
        "freight_ratio": safe_divide(freight, price),
        "price_per_item": safe_divide(price, col("total_items")),
        "is_boleto": flag(col("main_payment_type") == "boleto"),
        "is_high_installments": flag(col("max_installments") > rules.many_installments),
        "log_total_payment": log1p(zeroifnull("total_payment")),
        "high_freight_flag": flag(col("freight_ratio") > rules.high_freight_ratio),
        "freight_category": freight_category(le, rules),
        "freight_per_kg": clip(
            safe_divide(freight, col("total_weight_g") / 1000),
            0.0,
            rules.max_freight_per_kg,
        ),
    }


def freight_category(
    comparator: Callable[[Column, float], Column],
    rules: FeatureConfig = DEFAULT_FEATURE_CONFIG,
) -> Column:
    """Bin the freight ratio from 1 (low) to 3 (high); ``comparator`` determines whether upper bounds are inclusive."""
    bins = [(rules.low_freight_ratio, 1), (rules.high_freight_ratio, 2)]
    return band(col("freight_ratio"), comparator, bins, otherwise=3)


def seller_history_features(
    overall_late_rate: float | None, rules: FeatureConfig = DEFAULT_FEATURE_CONFIG
) -> FeatureExprs:
    """Return main seller features from ``past_orders`` and ``past_late``. New sellers get the overall late rate."""
    past_orders = col("past_orders")
    return {
        "seller_late_rate_hist": safe_divide(
            col("past_late"), past_orders, otherwise=overall_late_rate
        ),
        "seller_total_orders_hist": past_orders,
        "seller_is_experienced": is_experienced(past_orders, rules),
    }


def is_experienced(
    n_orders: Column, rules: FeatureConfig = DEFAULT_FEATURE_CONFIG
) -> Column:
    """Flag sellers with enough orders for a reliable late rate."""
    return flag(n_orders > rules.experienced_seller_orders)


def weighted_risk_sum(weights: Iterable[tuple[str, float]]) -> Column:
    """Return the weighted sum of the risk signal columns."""
    return sum(weight * col(signal) for signal, weight in weights)


def risk_features(risk_points: Column, max_risk_points: float | None) -> FeatureExprs:
    """Return the rule-based risk score, scaled to 10 at ``max_risk_points``, and route-product interaction features."""
    complexity = col("logistic_complexity")
    return {
        "risk_score": round_half_even(risk_points / lit(max_risk_points) * 10, 2),
        "region_x_complexity": col("region_risk_score") * complexity,
        "distance_x_complexity": col("distance_km") * complexity,
    }
