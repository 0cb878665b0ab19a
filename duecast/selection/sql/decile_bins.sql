-- Each numeric feature's bins between distinct base deciles, the outer ones open-ended.
-- uses: feature_values
WITH deciles AS (
    SELECT feature, unnest(quantile_cont(number, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1])) AS decile
    FROM feature_values
    WHERE in_base AND number IS NOT NULL
    GROUP BY feature
)
SELECT
    feature,
    if(lag(edge) OVER ascending IS NULL, '-Infinity'::DOUBLE, edge) AS above,
    if(lead(edge, 2) OVER ascending IS NULL, 'Infinity'::DOUBLE, lead(edge) OVER ascending) AS up_to
FROM (SELECT DISTINCT feature, round(decile, 9) AS edge FROM deciles)
WINDOW ascending AS (PARTITION BY feature ORDER BY edge)
QUALIFY lead(edge) OVER ascending IS NOT NULL
