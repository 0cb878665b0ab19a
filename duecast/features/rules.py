"""Business rules for feature engineering: regions, holidays, categories, thresholds and risk weights."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class FeatureConfig:
    """Feature parameters with defaults for a Brazilian marketplace. Override them with ``dataclasses.replace``."""

    # State codes for the North (hardest to reach), the Northeast, and the three main shipping origins.
    remote_states: tuple[str, ...] = ("AC", "AM", "AP", "PA", "RO", "RR", "TO")
    distant_states: tuple[str, ...] = (
        "AL",
        "BA",
        "CE",
        "MA",
        "PB",
        "PE",
        "PI",
        "RN",
        "SE",
    )
    hub_states: tuple[str, ...] = ("MG", "RJ", "SP")
    # Typical distance to destinations with region risk scores 1, 2 and 3.
    region_distances_km: tuple[int, int, int] = (500, 1800, 2800)
    long_distance_km: int = 1000

    # Fixed national holidays as (month, day), and the months of Black Friday and Christmas.
    holidays: tuple[tuple[int, int], ...] = (
        (1, 1),
        (4, 21),
        (5, 1),
        (9, 7),
        (10, 12),
        (11, 2),
        (11, 15),
        (12, 25),
    )
    peak_months: tuple[int, ...] = (11, 12)

    # Product categories with high and low shipping complexity. The source data has two spellings of home comfort.
    hard_categories: tuple[str, ...] = (
        "air_conditioning",
        "computers",
        "construction_tools_lights",
        "electronics",
        "furniture_decor",
        "garden_tools",
        "home_comfort",
        "home_confort",
        "housewares",
        "office_furniture",
        "small_appliances",
    )
    easy_categories: tuple[str, ...] = (
        "arts_and_craftmanship",
        "baby",
        "books_general_interest",
        "fashion_female_clothing",
        "fashion_male_clothing",
        "food_drink",
        "health_beauty",
        "perfumery",
        "stationery",
        "toys",
    )

    max_promise_days: int = 120
    short_promise_days: int = 10
    max_approval_ratio: float = 20.0
    slow_approval_ratio: float = 3.0
    oversized_cm: float = 60.0
    heavy_g: float = 5000.0
    simple_cart_items: int = 2
    many_installments: int = 6
    low_freight_ratio: float = 0.2
    high_freight_ratio: float = 0.5
    max_freight_per_kg: float = 500.0
    experienced_seller_orders: int = 50

    # Weight of each signal in the rule-based risk score, in points per unit.
    risk_weights: tuple[tuple[str, float], ...] = (
        ("region_risk_score", 2.5),
        ("approval_delay_flag", 2.5),
        ("logistic_complexity", 1.5),
        ("high_risk_day", 1.5),
        ("complex_route", 1.5),
        ("is_long_distance", 1.0),
        ("is_boleto", 1.0),
        ("has_oversized_item", 0.5),
        ("high_freight_flag", 0.5),
    )


DEFAULT_FEATURE_CONFIG = FeatureConfig()
