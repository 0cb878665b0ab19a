"""Validation and feature engineering for quotes submitted through the pre-sale risk form."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from operator import and_, lt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import cbrt, ceil, coalesce, col, concat_ws, least, lit, when

from duecast.features import formulas
from duecast.features.master import Baselines
from duecast.features.rules import DEFAULT_FEATURE_CONFIG, FeatureConfig
from duecast.functions.expressions import flag

# Inclusive valid range of each numeric form field.
FIELD_RANGES = {
    "estimated_delivery_days": (1, 45),
    "total_items": (1, 20),
    "unique_sellers": (1, 5),
    "total_weight_g": (50, 50_000),
    "volume_cm3": (100, 500_000),
    "max_dim_cm": (5, 150),
    "max_installments": (1, 24),
    "payment_methods": (1, 3),
    "total_price": (10, 15_000),
    "total_freight": (5, 500),
    "total_payment": (15, 15_500),
    "purchase_weekday": (0, 6),
    "purchase_hour": (0, 23),
    "purchase_month": (1, 12),
}
# Brazilian state codes and accepted payment types.
STATES = (
    "AC",
    "AL",
    "AM",
    "AP",
    "BA",
    "CE",
    "DF",
    "ES",
    "GO",
    "MA",
    "MG",
    "MS",
    "MT",
    "PA",
    "PB",
    "PE",
    "PI",
    "PR",
    "RJ",
    "RN",
    "RO",
    "RR",
    "RS",
    "SC",
    "SE",
    "SP",
    "TO",
)
PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card")
ALLOWED_VALUES = {
    "customer_state": STATES,
    "seller_state": STATES,
    "main_payment_type": PAYMENT_TYPES,
}
FIELDS = (*FIELD_RANGES, *ALLOWED_VALUES, "main_category")
# Default values for optional fields.
DEFAULTS = {"max_dim_cm": 30.0}

# Assumed values for inputs that are only known after the sale.
BOLETO_APPROVAL_HOURS = 26.0
CARD_APPROVAL_HOURS = 2.0
SLOW_BOLETO_INSTALLMENTS = 3
TYPICAL_SELLER_LATE_RATE = 0.09
TYPICAL_SELLER_ORDERS = 100

# The form classifies a few categories differently from training, and its risk score has a fixed scale and no approval term.
BULKY_CM3 = 200_000.0
FULL_RISK_POINTS = 15.0
_MEDIUM_RISK_CATEGORIES = (
    "home_comfort",
    "home_confort",
    "perfumery",
    "arts_and_craftmanship",
)
FORM_RULES = replace(
    DEFAULT_FEATURE_CONFIG,
    hard_categories=(
        *(
            name
            for name in DEFAULT_FEATURE_CONFIG.hard_categories
            if name not in _MEDIUM_RISK_CATEGORIES
        ),
        "computers_accessories",
    ),
    easy_categories=tuple(
        name
        for name in DEFAULT_FEATURE_CONFIG.easy_categories
        if name not in _MEDIUM_RISK_CATEGORIES
    ),
    risk_weights=(
        ("region_risk_score", 2.5),
        ("logistic_complexity", 1.5),
        ("high_risk_day", 1.5),
        ("complex_route", 1.5),
        ("is_boleto", 1.0),
        ("is_bulky", 0.5),
        ("high_freight_flag", 0.5),
    ),
)

FEATURES = (
    "estimated_delivery_days",
    "time_to_approve_hours",
    "distance_km",
    "total_weight_g",
    "avg_weight_g",
    "volume_cm3",
    "density_gcm3",
    "total_price",
    "total_freight",
    "total_payment",
    "freight_ratio",
    "price_per_item",
    "log_total_weight",
    "log_volume_cm3",
    "log_total_payment",
    "risk_score",
    "region_x_complexity",
    "distance_x_complexity",
    "weekday_x_hour",
    "seller_late_rate_hist",
    "seller_total_orders_hist",
    "max_dimension_cm",
    "region_risk_score",
    "logistic_complexity",
    "freight_category",
    "purchase_weekday",
    "purchase_hour",
    "purchase_month",
    "purchase_quarter",
    "high_risk_day",
    "is_weekend",
    "is_off_hours",
    "is_peak_season",
    "same_state",
    "interstate_flag",
    "complex_route",
    "is_long_distance",
    "has_oversized_item",
    "is_heavy",
    "carrito_complejo",
    "tiene_varios_vendedores",
    "is_boleto",
    "is_high_installments",
    "high_freight_flag",
    "approval_delay_flag",
    "is_short_promise",
    "seller_is_experienced",
)


def _field_conditions() -> dict[str, Column]:
    """Return the validation condition per field, sorted by name. NaN compares greater than every upper bound."""
    checks = {
        name: _field_or_default(name).between(low, high)
        for name, (low, high) in FIELD_RANGES.items()
    }
    checks |= {
        name: col(name).isin(*allowed_values)
        for name, allowed_values in ALLOWED_VALUES.items()
    }
    return {name: checks[name] for name in sorted(checks)}


def _field_or_default(field: str) -> Column:
    return coalesce(field, lit(DEFAULTS[field])) if field in DEFAULTS else col(field)


def filter_valid_quotes(quotes_df: DataFrame) -> DataFrame:
    """Return the quotes that pass every validation check."""
    return quotes_df.where(reduce(and_, _field_conditions().values()))


def failed_fields() -> Column:
    """Return a column with the comma-separated names of the fields that fail validation."""
    return concat_ws(
        ",",
        *(
            when(is_valid, None).otherwise(name)
            for name, is_valid in _field_conditions().items()
        ),
    )


def validate_quotes(quotes_df: DataFrame) -> DataFrame:
    """Return ``is_valid`` and ``failed_fields`` for each quote."""
    validated_df = quotes_df.select("quote_id", failed_fields().alias("failed_fields"))
    return validated_df.select(
        "quote_id", (col("failed_fields") == "").alias("is_valid"), "failed_fields"
    )


def get_rejected_quotes(quotes_df: DataFrame) -> DataFrame:
    """Return the invalid quotes with the fields that failed validation."""
    return validate_quotes(quotes_df).where("NOT is_valid").drop("is_valid")


def build_form_features(
    valid_quotes_df: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Return ``quote_id``, the serving-time model features and any form fields listed in ``passthrough_cols``."""
    risk_points = least(
        formulas.weighted_risk_sum(FORM_RULES.risk_weights), lit(FULL_RISK_POINTS)
    )
    is_slow_approval = (col("is_boleto") == 1) & (
        col("max_installments") > SLOW_BOLETO_INSTALLMENTS
    )
    form_exprs = {
        "freight_category": formulas.freight_category(lt, FORM_RULES),
        "purchase_quarter": ceil(col("purchase_month") / 3).cast("int"),
        "approval_delay_flag": flag(is_slow_approval),
        "seller_late_rate_hist": lit(TYPICAL_SELLER_LATE_RATE),
        "seller_total_orders_hist": lit(TYPICAL_SELLER_ORDERS).cast("bigint"),
        "seller_is_experienced": formulas.is_experienced(
            lit(TYPICAL_SELLER_ORDERS), FORM_RULES
        ),
        "is_bulky": flag(col("volume_cm3") > BULKY_CM3),
    }
    feature_exprs = (
        _presale_formulas(FORM_RULES)
        | form_exprs
        | formulas.risk_features(risk_points, FULL_RISK_POINTS)
    )
    return valid_quotes_df.withColumns(feature_exprs).select(
        "quote_id", *FEATURES, *passthrough_cols
    )


def build_serving_features(
    valid_quotes_df: DataFrame, required_cols: Sequence[str]
) -> DataFrame:
    """Extend ``build_form_features`` with any other required columns, taken from the input or null if missing."""
    extra_cols = [name for name in required_cols if name not in FEATURES]
    null_exprs = {
        name: lit(None).cast("double")
        for name in extra_cols
        if name not in valid_quotes_df.columns
    }
    return build_form_features(
        valid_quotes_df, *(name for name in extra_cols if name not in null_exprs)
    ).withColumns(null_exprs)


def build_training_features(
    valid_quotes_df: DataFrame,
    baselines: Baselines,
    config: FeatureConfig = DEFAULT_FEATURE_CONFIG,
) -> DataFrame:
    """Add the master table's candidate features using the training formulas, for models trained by this pipeline.

    Items are assumed to be cubes, with one product per seller. Date-dependent and seller history features are left
    null, so the fitted preprocessor imputes them from the train split.
    """
    dimension_cols = (
        "avg_length_cm",
        "avg_height_cm",
        "avg_width_cm",
        "max_height_cm",
        "max_width_cm",
    )
    placeholder_exprs = {
        "unique_products": col("unique_sellers"),
        **dict.fromkeys(dimension_cols, cbrt("volume_cm3")),
        "max_length_cm": col("max_dimension_cm"),
        **dict.fromkeys(
            ("semana_del_mes", "is_festivo", *formulas.seller_history_features(None)),
            lit(None).cast("double"),
        ),
    }
    approval_exprs = formulas.approval_features(baselines.median_approval_hours, config)
    approval_exprs["approval_hours_raw"] = col("time_to_approve_hours")
    risk_exprs = formulas.risk_features(
        formulas.weighted_risk_sum(config.risk_weights), baselines.max_risk_points
    )
    return valid_quotes_df.withColumns(
        _presale_formulas(config) | placeholder_exprs | approval_exprs | risk_exprs
    )


def _presale_formulas(config: FeatureConfig) -> formulas.FeatureExprs:
    """Adapt the training formulas to the form's fields, excluding features the form supplies or lacks inputs for."""
    shared_exprs = (
        formulas.calendar(config)
        | formulas.promised_days_features(config)
        | formulas.route(config)
        | {"avg_weight_g": col("total_weight_g") / col("total_items")}
        | formulas.product(config)
        | formulas.payment(config)
    )
    excluded_cols = {*FIELD_RANGES, "semana_del_mes", "is_festivo"}
    return {
        name: formula
        for name, formula in shared_exprs.items()
        if name not in excluded_cols
    } | {
        "is_peak_season": flag(col("purchase_month").isin(*config.peak_months)),
        "max_dimension_cm": _field_or_default("max_dim_cm"),
        "time_to_approve_hours": when(
            col("is_boleto") == 1, BOLETO_APPROVAL_HOURS
        ).otherwise(CARD_APPROVAL_HOURS),
    }
