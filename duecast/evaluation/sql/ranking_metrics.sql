-- Ranking metrics per model and split.
-- uses: group_ranking
SELECT model_name, part AS split, n_orders, n_late, auc, gini, average_precision, ks
FROM group_ranking
WHERE scheme = 'split'
