-- Every candidate's drift from the base rows to validation.
-- uses: period_psi
WITH measured AS (
    SELECT feature, coalesce(psi, 0) AS psi
    FROM candidate_features
    LEFT JOIN (SELECT * FROM period_psi WHERE period = 'val') USING (feature)
)
SELECT
    feature,
    psi,
    CASE WHEN psi < 0.10 THEN 'stable' WHEN psi > 0.25 THEN 'unstable' ELSE 'watch' END AS band,
    psi > 0.15 AS is_dropped
FROM measured
