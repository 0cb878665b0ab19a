-- The worst states of February and March 2018.
-- uses: closed_orders, unified_base
WITH sides AS (
    SELECT
        is_late_delivery,
        unnest(['customer', 'seller']) AS side,
        unnest([customer_state, seller_state]) AS state_code
    FROM closed_orders
    JOIN unified_base USING (order_id, order_purchase_timestamp)
    WHERE order_purchase_timestamp >= '2018-02-01' AND order_purchase_timestamp < '2018-04-01'
)
SELECT
    side,
    state_code,
    count(*) AS n_orders,
    100 * sum(is_late_delivery) / count(*) AS late_pct,
    row_number() OVER (PARTITION BY side ORDER BY late_pct DESC, state_code)::INT AS rank_no
FROM sides
WHERE state_code IS NOT NULL
GROUP BY side, state_code
QUALIFY side = 'seller' OR rank_no <= 20
