-- Volume, distance and promise per month.
-- uses: closed_orders, route_features, promise_approval_features
SELECT
    strftime(order_purchase_timestamp, '%Y-%m') AS year_month,
    count(*) AS n_orders,
    avg(distance_km) AS avg_distance_km,
    avg(estimated_delivery_days) AS avg_promised_days
FROM closed_orders
JOIN route_features USING (order_id)
JOIN promise_approval_features USING (order_id)
GROUP BY year_month
