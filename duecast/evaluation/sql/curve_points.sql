-- For each group's distinct scores, the orders at that score and from it upwards.
-- uses: score_groups
SELECT
    *,
    (sum(late_here) OVER downwards)::BIGINT AS tp,
    (sum(on_time_here) OVER downwards)::BIGINT AS fp,
    sum(late_here) OVER whole AS positives,
    sum(on_time_here) OVER whole AS negatives
FROM (
    SELECT scheme, model_name, part, score, sum(late) AS late_here, sum(1 - late) AS on_time_here
    FROM score_groups
    GROUP BY ALL
)
WINDOW whole AS (PARTITION BY scheme, model_name, part),
    downwards AS (PARTITION BY scheme, model_name, part ORDER BY score DESC)
