-- Scores in the three ways they are judged: by split, by month, and by split with the vote as a model.
-- uses: scored_orders, soft_vote
SELECT 'split' AS scheme, model_name, split AS part, is_late_delivery AS late, score FROM scored_orders
UNION ALL
SELECT 'month', model_name, strftime(order_purchase_timestamp, '%Y-%m'), is_late_delivery, score
FROM scored_orders
JOIN closed_orders USING (order_id, is_late_delivery)
UNION ALL
SELECT 'contest', model_name, split, is_late_delivery, score FROM scored_orders WHERE model_name != 'soft_vote'
UNION ALL
SELECT 'contest', 'soft_vote', split, is_late_delivery, score FROM soft_vote
