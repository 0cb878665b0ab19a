-- How trials fared against their own study in each range of each setting, and how much of that the setting explains.
WITH trials AS (
    SELECT
        *,
        trial_value - avg(trial_value) OVER study AS advantage,
        trial_value = max(trial_value) OVER study AS is_best
    FROM trial_log
    WHERE isfinite(trial_value)
    WINDOW study AS (PARTITION BY model_family, study_id)
),
placed AS (
    SELECT
        model_family, setting, advantage, is_best, edges::DOUBLE[] AS limits,
        len([edge FOR edge IN edges::DOUBLE[] IF edge <= logged])::INT AS range_no
    FROM trials, (VALUES
        ('c', params_c, [0.001, 0.01, 0.1, 1]),
        ('is_l1', (coalesce(params_penalty_saga, params_penalty_ll) = 'l1')::DOUBLE, [1]),
        ('n_trees', params_n_estimators, [200, 400, 600, 800]),
        ('max_leaves', params_num_leaves, [20, 40, 60, 80]),
        ('learning_rate', params_learning_rate, [0.01, 0.02, 0.04, 0.07]),
        ('min_leaf_rows', params_min_child_samples, [50, 100, 200, 300]),
        ('feature_share', params_feature_fraction, [0.6, 0.7, 0.8, 0.9]),
        ('row_share', params_bagging_fraction, [0.6, 0.7, 0.8, 0.9])
    ) AS settings (setting, logged, edges)
    WHERE NOT isnan(logged)
),
fitted AS (
    SELECT *, avg(advantage) OVER (PARTITION BY model_family, setting, range_no) AS range_mean FROM placed
),
explained AS (
    SELECT
        model_family, setting,
        if(var_pop(advantage) > 1e-18, var_pop(range_mean) / var_pop(advantage), NULL) AS importance
    FROM fitted
    GROUP BY ALL
)
SELECT
    model_family,
    setting,
    range_no,
    limits[range_no] AS at_least,
    limits[range_no + 1] AS below,
    count(*) AS n_trials,
    count(*) FILTER (is_best) AS n_best,
    avg(advantage) AS mean_advantage,
    importance
FROM placed JOIN explained USING (model_family, setting)
GROUP BY ALL
