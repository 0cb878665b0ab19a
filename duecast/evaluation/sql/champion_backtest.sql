-- The champion in the held-out splits, at its validation threshold.
-- uses: model_leaderboard, group_thresholds
WITH chosen AS (
    SELECT scheme, model_name, percent
    FROM group_thresholds
    JOIN model_leaderboard USING (model_name)
    WHERE is_champion AND scheme = 'contest' AND part = 'val' AND strategy = 'best_f1'
)
SELECT
    part AS split, model_name, threshold, auc, gini, average_precision, ks, tp, fp, tn, fn,
    alert_precision, recall, f1, accuracy, claims_avoided, saving
FROM chosen
JOIN group_alerts USING (scheme, model_name, percent)
JOIN group_ranking USING (scheme, model_name, part)
WHERE part != 'train'
