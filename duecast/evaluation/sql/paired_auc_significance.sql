-- Each pair of models' AUCs on their common orders, with the standard error of the difference, from ranks.
-- uses: scored_orders
WITH sides AS (
    SELECT a.split, a.model_name AS model_a, b.model_name AS model_b, order_id, a.is_late_delivery AS late, side,
           if(side = 'a', a.score, b.score) AS score
    FROM scored_orders a
    JOIN scored_orders b USING (order_id), (VALUES ('a'), ('b')) AS names (side)
    WHERE a.model_name < b.model_name
),
ranked AS (
    SELECT
        *,
        (rank() OVER by_score + count(*) OVER by_score - rank() OVER in_class - count(*) OVER in_class) / 2 AS n_below,
        count(*) OVER (PARTITION BY split, model_a, model_b, side)
            - count(*) OVER (PARTITION BY split, model_a, model_b, side, late) AS n_others
    FROM sides
    WINDOW by_score AS (PARTITION BY split, model_a, model_b, side ORDER BY score),
           in_class AS (PARTITION BY split, model_a, model_b, side, late ORDER BY score)
),
placed AS (
    SELECT split, model_a, model_b, late, max(share) FILTER (side = 'a') AS a, max(share) FILTER (side = 'b') AS b
    FROM (SELECT *, if(late = 1, n_below, n_others - n_below) / nullif(n_others, 0) AS share FROM ranked)
    GROUP BY split, model_a, model_b, order_id, late
),
measured AS (
    SELECT
        split, model_a, model_b,
        count(*) FILTER (late = 1) AS n_late,
        count(*) FILTER (late = 0) AS n_on_time,
        avg(a) FILTER (late = 1) AS auc_a,
        avg(b) FILTER (late = 1) AS auc_b,
        sqrt(var_samp(a - b) FILTER (late = 1) / n_late + var_samp(a - b) FILTER (late = 0) / n_on_time) AS spread
    FROM placed
    GROUP BY split, model_a, model_b
)
SELECT
    * EXCLUDE (spread),
    if(spread < 1e-9, 0, spread) AS std_error,
    CASE WHEN abs(auc_a - auc_b) > 1.96 * std_error AND abs(auc_a - auc_b) > 1e-9
         THEN if(auc_a > auc_b, model_a, model_b) END AS better_model
FROM measured
