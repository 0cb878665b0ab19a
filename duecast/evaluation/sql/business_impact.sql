-- What the alerts at 0.56 are worth.
-- uses: group_alerts
WITH alerts AS (
    SELECT model_name, part, tp, fp, fn, 528 * tp / greatest(tp + fn, 1) AS monthly_catches
    FROM group_alerts
    WHERE scheme = 'split' AND percent = 56
)
SELECT
    model_name,
    part AS split,
    tp,
    fp,
    fn,
    0.7::DOUBLE * tp AS claims_avoided,
    31.5::DOUBLE * tp AS gross_saving,
    8::DOUBLE * (tp + fp) AS intervention_cost,
    gross_saving - intervention_cost AS net_saving,
    45::DOUBLE * fn AS missed_cost,
    100 * tp / greatest(tp + fn, 1) AS detection_pct,
    100 * tp / greatest(tp + fp, 1) AS alert_precision_pct,
    31.5 * monthly_catches - 8 * (monthly_catches + monthly_catches * fp / greatest(tp, 1)) AS monthly_saving,
    12 * monthly_saving AS annual_saving
FROM alerts
