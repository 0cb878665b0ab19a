-- Every candidate of every order in a split, filled, clipped, encoded and scaled. A feature without a role keeps nulls.
-- uses: clipped_values, scaling_statistics, woe_table
SELECT
    order_id,
    split,
    is_late_delivery,
    feature,
    if(category IS NULL, coalesce((number - center) / spread, number), coalesce(woe, 0)) AS prepared
FROM clipped_values
LEFT JOIN scaling_statistics USING (feature)
LEFT JOIN woe_table USING (feature, category)
