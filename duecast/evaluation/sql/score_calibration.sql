-- Isotonic calibration by its max-min formula over all ranges of validation scores, then linear interpolation.
-- uses: scored_orders
WITH points AS (
    SELECT model_name, score, count(*) AS n, sum(is_late_delivery) AS late
    FROM scored_orders
    WHERE split = 'val'
    GROUP BY ALL
),
ranges AS (
    SELECT model_name, low.score AS low, high.score AS high, sum(high.late) OVER up / sum(high.n) OVER up AS rate
    FROM points AS low
    JOIN points AS high USING (model_name)
    WHERE low.score <= high.score
    WINDOW up AS (PARTITION BY model_name, low.score ORDER BY high.score)
),
fitted AS (
    SELECT model_name, high AS knot, max(least_rate) AS level
    FROM (SELECT *, min(rate) OVER (PARTITION BY model_name, low ORDER BY high DESC) AS least_rate FROM ranges)
    GROUP BY ALL
)
SELECT
    scored.*,
    coalesce(
        below.level + (above.level - below.level) * (score - below.knot) / nullif(above.knot - below.knot, 0),
        below.level,
        above.level
    ) AS calibrated_score
FROM scored_orders AS scored
ASOF LEFT JOIN fitted AS below ON scored.model_name = below.model_name AND score >= below.knot
ASOF LEFT JOIN fitted AS above ON scored.model_name = above.model_name AND score <= above.knot
