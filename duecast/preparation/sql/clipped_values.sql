-- Feature values after filling and clipping.
-- uses: filled_values, clip_limits
SELECT filled_values.* REPLACE (least(greatest(number, low_limit), high_limit) AS number)
FROM filled_values
LEFT JOIN clip_limits USING (feature)
