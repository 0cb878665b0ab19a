-- The late rate of every window of 28 purchase days.
-- uses: closed_orders
SELECT
    order_purchase_timestamp::DATE - days_back::INT AS window_start,
    count(*) AS n_orders,
    sum(is_late_delivery)::BIGINT AS n_late,
    100 * n_late / n_orders AS late_pct
FROM closed_orders, range(28) AS offsets (days_back)
GROUP BY window_start
