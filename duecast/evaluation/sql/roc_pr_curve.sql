-- Every point of the validation curves.
-- uses: curve_points
SELECT
    model_name,
    score AS threshold,
    tp,
    fp,
    tp / nullif(positives, 0) AS tpr,
    fp / nullif(negatives, 0) AS fpr,
    tp / (tp + fp) AS alert_precision
FROM curve_points
WHERE scheme = 'split' AND part = 'val'
