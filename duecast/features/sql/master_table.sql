-- Closed orders with their inputs, their label and every derived feature.
-- uses: order_table, closed_orders, risk_score_features, seller_history
SELECT *
FROM order_table
JOIN (SELECT order_id, is_late_delivery, delay_days FROM closed_orders) USING (order_id)
JOIN calendar_features USING (order_id)
JOIN promise_approval_features USING (order_id)
JOIN route_features USING (order_id)
JOIN product_features USING (order_id)
JOIN payment_features USING (order_id)
JOIN (SELECT * EXCLUDE (main_seller_id) FROM seller_history) USING (order_id)
JOIN risk_score_features USING (order_id)
