-- Every closed order scored by every saved model, walking the trees node by node.
-- uses: master_table
WITH RECURSIVE cells AS (
    SELECT *
    FROM (SELECT order_id, try_cast(COLUMNS(* EXCLUDE (order_id)) AS DOUBLE) FROM master_table)
    UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE (order_id))))
),
all_terms AS (SELECT bundle_version, unnest(terms, recursive := true) FROM model_bundles WHERE model_kind = 'linear'),
all_nodes AS (SELECT bundle_version, unnest(nodes, recursive := true) FROM model_bundles WHERE model_kind = 'trees'),
walk AS (
    SELECT bundle_version, order_id, tree_no, node_no FROM master_table, all_nodes WHERE node_no = 0
    UNION ALL
    SELECT bundle_version, order_id, tree_no, if(coalesce(x, 0) <= cut, left_no, right_no)
    FROM walk
    JOIN all_nodes USING (bundle_version, tree_no, node_no)
    LEFT JOIN cells USING (order_id, feature)
    WHERE cut IS NOT NULL
),
parts AS (
    SELECT bundle_version, order_id, leaf_value AS part
    FROM walk
    JOIN all_nodes USING (bundle_version, tree_no, node_no)
    UNION ALL
    SELECT bundle_version, order_id, weight * (x - center) / spread FROM cells JOIN all_terms USING (feature)
    UNION ALL
    SELECT bundle_version, order_id, intercept FROM master_table, model_bundles
)
SELECT bundle_version, order_id, 1 / (1 + exp(-sum(part))) AS probability, probability >= threshold AS is_alert
FROM parts
JOIN (SELECT bundle_version, threshold FROM model_bundles) USING (bundle_version)
GROUP BY bundle_version, order_id, threshold
