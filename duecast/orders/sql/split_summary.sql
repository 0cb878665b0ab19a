-- Size and balance of the four splits.
-- uses: closed_orders
SELECT
    split,
    count(order_id) AS n_orders,
    count(*) FILTER (is_late_delivery = 1) AS n_late,
    count(*) FILTER (is_late_delivery = 0) AS n_on_time,
    100 * n_late / greatest(n_orders, 1) AS late_pct,
    n_on_time / greatest(n_late, 1) AS imbalance
FROM (VALUES ('train'), ('val'), ('backtest'), ('live')) AS splits (split)
LEFT JOIN closed_orders USING (split)
GROUP BY split
