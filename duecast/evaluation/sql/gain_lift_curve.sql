-- Gain and lift along each model's validation orders.
-- uses: scored_orders
WITH ranked AS (
    SELECT
        model_name,
        order_id,
        row_number() OVER riskiest_first AS rank_no,
        row_number() OVER riskiest_first / count(*) OVER whole AS population_share,
        sum(is_late_delivery) OVER riskiest_first / nullif(sum(is_late_delivery) OVER whole, 0) AS gain
    FROM scored_orders
    WHERE split = 'val'
    WINDOW whole AS (PARTITION BY model_name), riskiest_first AS (PARTITION BY model_name ORDER BY score DESC, order_id)
)
SELECT *, gain / greatest(population_share, 0.001) AS lift FROM ranked
