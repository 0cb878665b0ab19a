-- The headline figures.
-- uses: closed_orders
SELECT
    count(*) AS n_orders,
    count(*) FILTER (is_late_delivery = 1) AS n_late,
    100 * n_late / nullif(n_orders, 0) AS late_pct,
    count(*) FILTER (month(order_purchase_timestamp) >= 11) AS n_peak_season,
    2268 * n_late // 100 AS potential_saving
FROM closed_orders
