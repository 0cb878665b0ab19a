-- Alerts per model and split at 0.40.
-- uses: group_alerts
SELECT model_name, part AS split, tp, fp, tn, fn, alert_precision, recall, f1, accuracy, claims_avoided, saving
FROM group_alerts
WHERE scheme = 'split' AND percent = 40
