-- The size of each stored set: the balanced train, the whole train and the three later splits.
-- uses: closed_orders, candidate_features
SELECT
    set_name,
    if(set_name = 'train', 4 * count(*) FILTER (is_late_delivery = 1), count(order_id)) AS n_orders,
    count(*) FILTER (is_late_delivery = 1) AS n_late,
    (SELECT count(*) FROM candidate_features)::INT AS n_features
FROM (VALUES ('train'), ('train_original'), ('val'), ('backtest'), ('live')) AS names (set_name)
LEFT JOIN closed_orders ON split = replace(set_name, '_original', '')
GROUP BY set_name
