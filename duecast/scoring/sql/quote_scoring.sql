-- The decision on each valid quote by the linear model in service.
-- uses: quote_features
WITH bundle AS (SELECT * FROM model_bundles WHERE bundle_version = '3.0.0'),
cells AS (
    SELECT *
    FROM (SELECT quote_id, COLUMNS(* EXCLUDE (quote_id))::DOUBLE FROM quote_features)
    UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE (quote_id))))
),
sums AS (
    SELECT quote_id, sum(weight * (x - center) / spread) AS total
    FROM cells
    JOIN (SELECT unnest(terms, recursive := true) FROM bundle) USING (feature)
    GROUP BY quote_id
)
SELECT
    quote_id,
    1 / (1 + exp(-intercept - coalesce(total, 0))) AS probability,
    probability >= threshold AS is_alert,
    round_even(1000 * probability, 0) / 100 AS score,
    ['low', 'medium', 'high'][1 + (score >= 3.5)::INT + (score >= 6.5)::INT] AS tier,
    CASE tier WHEN 'high' THEN 'act_now' WHEN 'medium' THEN 'monitor' ELSE 'normal_flow' END AS advice,
    ((15 * region_risk_score + 8 * logistic_complexity) // 10)::INT AS buffer_days
FROM quote_features
LEFT JOIN sums USING (quote_id), bundle
