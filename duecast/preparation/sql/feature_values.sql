-- One row per closed order and candidate feature, with its raw value as a number or as text.
-- uses: master_table, closed_orders, candidate_features
WITH cells AS (
    SELECT *
    FROM (SELECT order_id, COLUMNS(* EXCLUDE (order_id))::VARCHAR FROM master_table)
    UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS(* EXCLUDE (order_id))))
)
SELECT
    order_id,
    split,
    order_purchase_timestamp <= '2018-01-31' AS in_base,
    strftime(order_purchase_timestamp, '%Y-%m') AS year_month,
    is_late_delivery,
    feature,
    if(feature_role = 'categorical', NULL, cell)::DOUBLE AS number,
    if(feature_role = 'categorical', cell, NULL) AS text
FROM cells
JOIN candidate_features USING (feature)
JOIN closed_orders USING (order_id)
