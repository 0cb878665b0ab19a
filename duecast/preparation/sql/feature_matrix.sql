-- Every order's prepared feature array and class weight.
-- uses: prepared_values
SELECT
    order_id,
    split,
    is_late_delivery,
    list(coalesce(prepared, 0) ORDER BY feature_no) AS features,
    if(
        split = 'train',
        count(*) OVER (PARTITION BY split) / (2 * count(*) OVER (PARTITION BY split, is_late_delivery)),
        NULL
    ) AS class_weight
FROM prepared_values
JOIN candidate_features USING (feature)
GROUP BY order_id, split, is_late_delivery
