-- The drop in AUC from train to validation.
-- uses: ranking_metrics
SELECT
    model_name,
    max(auc) FILTER (split = 'train') AS auc_train,
    max(auc) FILTER (split = 'val') AS auc_val,
    auc_train - auc_val AS gap,
    CASE WHEN gap < 0.10 THEN 'ok' WHEN gap < 0.20 THEN 'moderate' WHEN gap >= 0.20 THEN 'overfit' END AS band
FROM ranking_metrics
GROUP BY model_name
