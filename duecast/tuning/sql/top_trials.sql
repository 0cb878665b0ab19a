-- The twenty best trials of each study.
SELECT
    study_id,
    row_number() OVER (PARTITION BY study_id ORDER BY trial_value DESC, trial_number)::INT AS rank_no,
    model_family,
    trial_number,
    trial_value,
    string_split(duration, ' ')[-1] AS clock_time
FROM trial_log
WHERE NOT isnan(trial_value)
QUALIFY rank_no <= 20
