-- Absolute correlations among the label and the numeric candidates of the base rows, nulls as 0.
-- uses: feature_values
WITH cells AS (
    SELECT order_id, feature, coalesce(number, 0) AS number FROM feature_values WHERE in_base
    UNION ALL
    SELECT DISTINCT order_id, 'is_late_delivery', is_late_delivery FROM feature_values WHERE in_base
),
variables AS (
    SELECT feature FROM candidate_features WHERE feature_role != 'categorical' UNION SELECT 'is_late_delivery'
),
measured AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, abs(corr(a.number, b.number)) AS r
    FROM cells AS a
    JOIN cells AS b ON a.order_id = b.order_id AND a.feature < b.feature
    GROUP BY ALL
    HAVING min(a.number) < max(a.number) AND min(b.number) < max(b.number)
)
SELECT a.feature AS feature_a, b.feature AS feature_b, if(r < 1e-9, 0, r) AS abs_r
FROM variables AS a
JOIN variables AS b ON a.feature < b.feature
LEFT JOIN measured ON measured.feature_a = a.feature AND measured.feature_b = b.feature
