-- Train mean and population deviation after filling and clipping.
-- uses: clipped_values
SELECT feature, favg(number) AS center, if(min(number) = max(number), 1, stddev_pop(number)) AS spread
FROM candidate_features
LEFT JOIN (SELECT * FROM clipped_values WHERE split = 'train') USING (feature)
WHERE feature_role = 'numeric'
GROUP BY feature
