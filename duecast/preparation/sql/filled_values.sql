-- Feature values of the orders that have a split, with nulls filled.
-- uses: feature_values, imputation_values
SELECT
    order_id,
    split,
    is_late_delivery,
    feature,
    coalesce(number, fill_number) AS number,
    coalesce(text, fill_text) AS category
FROM feature_values
LEFT JOIN imputation_values USING (feature)
WHERE split IS NOT NULL
