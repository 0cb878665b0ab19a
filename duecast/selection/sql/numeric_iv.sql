-- Every numeric candidate's information value over its decile bins.
-- uses: decile_bins
WITH counts AS (
    SELECT decile_bins.feature, count(number) AS n, coalesce(sum(is_late_delivery), 0) AS n_late
    FROM decile_bins
    LEFT JOIN feature_values
        ON feature_values.feature = decile_bins.feature AND in_base
        AND round(number, 9) > above AND round(number, 9) <= up_to
    GROUP BY decile_bins.feature, up_to
),
totals AS (
    SELECT feature, greatest(sum(n_late), 1) AS events, greatest(sum(n) - events, 1) AS others
    FROM counts
    GROUP BY feature
),
shares AS (
    SELECT
        feature,
        coalesce(nullif(n_late / events, 0), 1e-6) AS late,
        coalesce(nullif((n - n_late) / others, 0), 1e-6) AS on_time
    FROM counts
    JOIN totals USING (feature)
)
SELECT feature, coalesce(sum((late - on_time) * ln(late / on_time)), 0) AS iv, iv < 0.02 AS is_dropped
FROM candidate_features
LEFT JOIN shares USING (feature)
WHERE feature_role != 'categorical'
GROUP BY feature
