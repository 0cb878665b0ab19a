"""Roles of the master table columns, which determine their preprocessing and whether they can be model features."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from duecast.config import LABEL_COL


@dataclass(frozen=True)
class ColumnRoles:
    """Column names by role. Unlisted numeric columns, such as cart counts, are candidates and pass through unchanged."""

    # Imputed with the median and standardised.
    numeric: tuple[str, ...] = (
        "estimated_delivery_days",
        "approval_ratio",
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
        "freight_per_kg",
    )
    # Long-tailed numeric features, clipped before standardisation.
    clipped: tuple[str, ...] = (
        "approval_ratio",
        "total_weight_g",
        "freight_ratio",
        "volume_cm3",
        "density_gcm3",
        "total_price",
        "total_freight",
        "estimated_delivery_days",
        "total_payment",
        "price_per_item",
        "max_dimension_cm",
        "freight_per_kg",
        "weekday_x_hour",
    )
    # Imputed with the median and not scaled.
    ordinal: tuple[str, ...] = (
        "region_risk_score",
        "logistic_complexity",
        "freight_category",
        "purchase_weekday",
        "purchase_hour",
        "bin_hora",
        "semana_del_mes",
        "approval_bin",
    )
    # Binary flags, imputed with 0.
    binary: tuple[str, ...] = (
        "high_risk_day",
        "is_weekend",
        "is_off_hours",
        "is_peak_season",
        "is_festivo",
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
    # String columns, imputed with the mode and weight-of-evidence encoded.
    categorical: tuple[str, ...] = (
        "customer_state",
        "seller_state",
        "main_category",
        "main_payment_type",
    )
    # Flags and bins that nominal oversampling copies instead of interpolating.
    nominal: tuple[str, ...] = (
        "is_weekend",
        "is_off_hours",
        "high_risk_day",
        "is_peak_season",
        "is_festivo",
        "is_short_promise",
        "same_state",
        "complex_route",
        "is_long_distance",
        "has_oversized_item",
        "is_heavy",
        "carrito_complejo",
        "tiene_varios_vendedores",
        "is_boleto",
        "is_high_installments",
        "high_freight_flag",
        "seller_is_experienced",
        "bin_hora",
        "approval_bin",
        "logistic_complexity",
        "freight_category",
    )
    # Numeric columns excluded from models: keys, a helper column, and post-delivery values (target leakage).
    withheld: tuple[str, ...] = (
        "order_id",
        "customer_id",
        "main_seller_id",
        "customer_zip_code_prefix",
        "seller_zip_code_prefix",
        "approval_hours_raw",
        "delay_days",
        "real_delivery_days",
        "estimation_error_days",
        "review_score",
        LABEL_COL,
    )

    def candidates(self, df: DataFrame) -> list[str]:
        """Return the candidate feature columns in schema order."""
        return [
            field.name
            for field in df.schema
            if field.name in self.categorical
            or (
                isinstance(field.dataType, NumericType)
                and field.name not in self.withheld
            )
        ]

    def numeric_candidates(self, df: DataFrame) -> list[str]:
        """Return the candidate features that are numeric in the master table."""
        return [name for name in self.candidates(df) if name not in self.categorical]


ROLES = ColumnRoles()
