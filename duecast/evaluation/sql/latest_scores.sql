-- The current usable score per order and model.
SELECT order_id, model_name, scored_at, score
FROM model_scores
WHERE score BETWEEN 0 AND 1 AND NOT isnan(score)
QUALIFY row_number() OVER (PARTITION BY order_id, model_name ORDER BY scored_at DESC, score DESC) = 1
