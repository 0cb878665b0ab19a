-- Late rates by destination risk, weekday and state, worst first.
-- uses: closed_orders, route_features, calendar_features, unified_base
WITH segments AS (
    SELECT
        is_late_delivery,
        unnest(['region_risk_score', 'purchase_weekday', 'customer_state']) AS dimension,
        unnest([region_risk_score::VARCHAR, purchase_weekday::VARCHAR, customer_state]) AS segment
    FROM closed_orders
    JOIN route_features USING (order_id)
    JOIN calendar_features USING (order_id)
    JOIN unified_base USING (order_id)
)
SELECT
    dimension,
    segment,
    count(*) AS n_orders,
    sum(is_late_delivery)::BIGINT AS n_late,
    100 * n_late / n_orders AS late_pct,
    row_number() OVER (PARTITION BY dimension ORDER BY late_pct DESC, segment)::INT AS rank_no
FROM segments
WHERE segment IS NOT NULL
GROUP BY dimension, segment
