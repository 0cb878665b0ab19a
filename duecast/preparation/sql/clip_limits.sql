-- The 1st and 99th train percentiles after filling.
-- uses: filled_values
SELECT feature, quantile_cont(number, 0.01) AS low_limit, quantile_cont(number, 0.99) AS high_limit
FROM candidate_features
LEFT JOIN (SELECT * FROM filled_values WHERE split = 'train') USING (feature)
WHERE is_clipped
GROUP BY feature
