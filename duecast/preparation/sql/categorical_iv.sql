-- The information value of the text features.
-- uses: woe_table
SELECT
    feature,
    coalesce(sum((late_share - on_time_share) * woe), 0) AS iv,
    CASE WHEN iv > 0.3 THEN 'strong' WHEN iv > 0.1 THEN 'medium' ELSE 'weak' END AS strength
FROM candidate_features
LEFT JOIN woe_table USING (feature)
WHERE feature_role = 'categorical'
GROUP BY feature
