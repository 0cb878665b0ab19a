-- Ranking metrics of every group.
-- uses: curve_points
SELECT
    scheme,
    model_name,
    part,
    (positives + negatives)::BIGINT AS n_orders,
    positives::BIGINT AS n_late,
    sum(late_here * (negatives - fp + on_time_here / 2)) / nullif(positives * negatives, 0) AS auc,
    2 * auc - 1 AS gini,
    if(auc IS NULL, NULL, sum(late_here * tp / (tp + fp)) / positives) AS average_precision,
    max(tp / nullif(positives, 0) - fp / nullif(negatives, 0)) AS ks
FROM curve_points
GROUP BY scheme, model_name, part, positives, negatives
