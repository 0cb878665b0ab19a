-- Each candidate's share of nulls among the base rows.
-- uses: feature_values
SELECT
    feature,
    count(order_id) - count(number) - count(text) AS n_missing,
    n_missing / nullif(count(order_id), 0) AS missing_share,
    coalesce(missing_share > 0.10, false) AS is_dropped
FROM candidate_features
LEFT JOIN (SELECT * FROM feature_values WHERE in_base) USING (feature)
GROUP BY feature
