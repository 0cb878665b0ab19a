-- Each study's ten-trial moving average and best value.
SELECT
    study_id,
    trial_number,
    row_number() OVER (PARTITION BY study_id ORDER BY trial_number)::INT AS seq_no,
    trial_value,
    if(count(*) OVER last_ten = 10, avg(trial_value) OVER last_ten, NULL) AS moving_avg,
    max(trial_value) OVER (PARTITION BY study_id) AS study_best
FROM trial_log
WHERE NOT isnan(trial_value)
WINDOW last_ten AS (PARTITION BY study_id ORDER BY trial_number ROWS 9 PRECEDING)
