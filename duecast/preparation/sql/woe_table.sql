-- The weight of evidence of every category in train.
-- uses: filled_values
WITH totals AS (
    SELECT greatest(sum(is_late_delivery), 1) AS events, greatest(count(*) - events, 1) AS others
    FROM closed_orders
    WHERE split = 'train'
)
SELECT
    feature,
    category,
    count(*) AS n_orders,
    sum(is_late_delivery)::BIGINT AS n_late,
    coalesce(nullif(n_late / events, 0), 1e-6) AS late_share,
    coalesce(nullif((n_orders - n_late) / others, 0), 1e-6) AS on_time_share,
    ln(late_share / on_time_share) AS woe
FROM filled_values, totals
WHERE split = 'train' AND category IS NOT NULL
GROUP BY feature, category, events, others
