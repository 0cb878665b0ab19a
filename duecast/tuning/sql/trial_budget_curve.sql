-- What stopping each longer study after a budget of trials would have cost in value and saved in trials and hours.
WITH trials AS (
    SELECT
        model_family, study_id, trial_number,
        if(isfinite(trial_value), trial_value, NULL) AS result,
        if(
            regexp_full_match(duration, '\d{1,9} days? \d\d:\d\d:\d\d(\.\d+)?'),
            regexp_extract_all(duration, '[\d.]+'),
            NULL
        )::DOUBLE[] AS parts
    FROM trial_log
),
stops AS (
    SELECT
        model_family, study_id, budget,
        max(result) - max(result) FILTER (trial_number < budget) AS regret,
        count(*) FILTER (trial_number >= budget) AS n_beyond,
        sum(24 * parts[1] + parts[2] + parts[3] / 60 + parts[4] / 3600) FILTER (trial_number >= budget) AS hours_beyond
    FROM trials, unnest([2, 5, 10, 20, 50, 100, 150]) AS budgets (budget)
    GROUP BY ALL
)
SELECT
    model_family,
    budget,
    count(*) AS n_studies,
    count(regret) AS n_with_result,
    count(*) FILTER (regret <= 0.002) AS n_close_enough,
    avg(regret) AS mean_regret,
    max(regret) AS max_regret,
    sum(n_beyond)::BIGINT AS trials_saved,
    coalesce(sum(hours_beyond), 0) AS hours_saved
FROM stops
WHERE n_beyond > 0
GROUP BY ALL
