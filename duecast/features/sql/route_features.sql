-- Features of the two states.
-- uses: closed_orders, unified_base
SELECT
    order_id,
    CASE
        WHEN customer_state IN ('AM', 'PA', 'RO', 'AC', 'RR', 'AP', 'TO') THEN 3
        WHEN customer_state IN ('BA', 'PE', 'MA', 'PI', 'CE', 'RN', 'PB', 'AL', 'SE') THEN 2
        ELSE 1
    END AS region_risk_score,
    if(customer_state = seller_state, 1, 0) AS same_state,
    1 - same_state AS interstate_flag,
    if(seller_state IN ('SP', 'RJ', 'MG') AND region_risk_score = 3, 1, 0) AS complex_route,
    [500, 1800, 2800][region_risk_score] AS distance_km,
    (distance_km > 1000)::INT AS is_long_distance
FROM unified_base
SEMI JOIN closed_orders USING (order_id)
