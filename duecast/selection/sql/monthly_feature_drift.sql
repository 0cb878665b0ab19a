-- Every numeric candidate's drift in each month after the base rows.
-- uses: period_psi
WITH months AS (
    SELECT feature, year_month, count(number) AS n_values
    FROM feature_values
    JOIN candidate_features USING (feature)
    WHERE year_month >= '2018-02' AND feature_role != 'categorical'
    GROUP BY ALL
)
SELECT months.*, coalesce(period_psi.psi, 0) AS psi, coalesce(period_psi.psi > 0.15, false) AS is_alert
FROM months
LEFT JOIN period_psi ON period_psi.feature = months.feature AND period = year_month
