-- The rule-based score and its interactions.
-- uses: calendar_features, promise_approval_features, route_features, product_features, payment_features
WITH points AS (
    SELECT
        *,
        (
            2.5 * (region_risk_score + approval_delay_flag)
            + 1.5 * (logistic_complexity + high_risk_day + complex_route)
            + is_long_distance + is_boleto
            + 0.5 * (has_oversized_item + high_freight_flag)
        )::DOUBLE AS raw
    FROM calendar_features
    JOIN promise_approval_features USING (order_id)
    JOIN route_features USING (order_id)
    JOIN product_features USING (order_id)
    JOIN payment_features USING (order_id)
)
SELECT
    order_id,
    round_even(raw * 1000 / (SELECT max(raw) FROM points), 0) / 100 AS risk_score,
    region_risk_score * logistic_complexity AS region_x_complexity,
    distance_km * logistic_complexity AS distance_x_complexity
FROM points
