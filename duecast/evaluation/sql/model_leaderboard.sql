-- The logged models and their vote on validation.
-- uses: group_ranking, group_alerts
WITH board AS (
    SELECT model_name, auc, gini, average_precision, ks, tp, fp, tn, fn, alert_precision, recall, f1, accuracy
    FROM group_ranking
    JOIN group_alerts USING (scheme, model_name, part)
    WHERE scheme = 'contest' AND part = 'val' AND percent = 40
),
winner AS (
    SELECT model_name, list_position(['forest', 'soft_vote', 'boost_shallow', 'boost_leaf'], model_name) AS place
    FROM board
    WHERE auc IS NOT NULL AND place IS NOT NULL
    ORDER BY round(auc, 4) DESC, place
    LIMIT 1
)
SELECT *, model_name IN (SELECT model_name FROM winner) AS is_champion FROM board
