-- The three thresholds per model and split.
-- uses: group_thresholds
SELECT model_name, part AS split, strategy, threshold, alert_precision, recall, f1
FROM group_thresholds
WHERE scheme = 'split'
