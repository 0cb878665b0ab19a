-- Train medians and modes.
-- uses: feature_values
WITH train AS (SELECT * FROM feature_values WHERE split = 'train'),
modes AS (
    SELECT DISTINCT ON (feature) feature, text AS commonest
    FROM (SELECT feature, text, count(*) AS n FROM train WHERE text IS NOT NULL GROUP BY ALL)
    ORDER BY feature, n DESC, text
)
SELECT
    feature,
    feature_role,
    count(order_id) - count(number) - count(text) AS n_missing,
    median(number) AS fill_number,
    if(feature_role = 'categorical', coalesce(commonest, 'unknown'), NULL) AS fill_text
FROM candidate_features
LEFT JOIN train USING (feature)
LEFT JOIN modes USING (feature)
WHERE feature_role != 'unchanged'
GROUP BY feature, feature_role, commonest
