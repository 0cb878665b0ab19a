-- The threshold that each strategy picks for every group.
-- uses: group_alerts
WITH merits AS (
    SELECT
        *,
        unnest(['best_f1', 'best_f1_tuning', 'max_recall']) AS strategy,
        unnest([f1, if(percent < 80, f1, 0), if(percent < 80 AND alert_precision >= 0.08, recall, 0)]) AS merit
    FROM group_alerts
)
SELECT *
FROM merits
WHERE merit > 0 OR percent = 50
QUALIFY row_number() OVER (PARTITION BY scheme, model_name, part, strategy ORDER BY merit DESC, percent) = 1
