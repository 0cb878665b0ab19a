-- Each model's quality per purchase month.
-- uses: group_ranking, threshold_choice
SELECT model_name, part AS year_month, n_orders, 100 * n_late / n_orders AS late_pct, auc, threshold, recall, f1
FROM group_ranking
JOIN group_alerts USING (scheme, model_name, part)
LEFT JOIN (
    SELECT model_name, threshold AS chosen FROM threshold_choice WHERE split = 'val' AND strategy = 'best_f1'
) USING (model_name)
WHERE scheme = 'month' AND threshold = coalesce(chosen, 0.5)
