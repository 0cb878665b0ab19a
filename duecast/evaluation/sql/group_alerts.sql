-- Alerts of every group at every whole percent.
-- uses: score_groups
SELECT
    scheme,
    model_name,
    part,
    percent,
    percent / 100 AS threshold,
    count(*) FILTER (score >= percent / 100 AND late = 1) AS tp,
    count(*) FILTER (score >= percent / 100 AND late = 0) AS fp,
    count(*) FILTER (score < percent / 100 AND late = 0) AS tn,
    count(*) FILTER (score < percent / 100 AND late = 1) AS fn,
    tp / greatest(tp + fp, 1) AS alert_precision,
    tp / greatest(tp + fn, 1) AS recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
    (tp + tn) / count(*) AS accuracy,
    round_even(7 * tp / 10, 0)::BIGINT AS claims_avoided,
    round_even(63 * tp / 2, 0)::BIGINT AS saving
FROM score_groups, range(10, 90) AS grid (percent)
GROUP BY scheme, model_name, part, percent
