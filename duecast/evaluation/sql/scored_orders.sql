-- Current scores beside outcomes.
-- uses: latest_scores, closed_orders
SELECT order_id, model_name, split, is_late_delivery, score
FROM latest_scores
JOIN closed_orders USING (order_id)
WHERE split IS NOT NULL
