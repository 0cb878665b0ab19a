-- Volume and late rate of the larger months and of all orders.
-- uses: closed_orders
SELECT
    strftime(order_purchase_timestamp, '%Y-%m') AS year_month,
    CASE
        WHEN year_month <= '2018-05' THEN 'train'
        WHEN year_month = '2018-06' THEN 'val'
        WHEN year_month = '2018-07' THEN 'backtest'
        ELSE 'live'
    END AS period_name,
    count(*) AS n_orders,
    100 * sum(is_late_delivery) / count(*) AS late_pct
FROM closed_orders
GROUP BY year_month
HAVING count(*) > 50
UNION ALL
SELECT 'all', NULL, count(*), 100 * sum(is_late_delivery) / count(*) FROM closed_orders
