-- Each saved model's AUC on the trustworthy live orders, by comparing every late order with every on-time one.
-- uses: saved_model_scoring
WITH live AS (
    SELECT
        order_id,
        is_late_delivery,
        order_purchase_timestamp >= '2018-08-01' AND order_estimated_delivery_date <= '2018-08-29' AS in_cohort
    FROM closed_orders
    JOIN dated_orders USING (order_id, order_purchase_timestamp)
    WHERE split = 'live'
),
sizes AS (
    SELECT
        count(*) AS n_live,
        count(*) FILTER (in_cohort) AS n_cohort,
        100 * n_cohort / nullif(n_live, 0) AS cohort_pct,
        100 * sum(is_late_delivery) FILTER (in_cohort) / n_cohort AS late_pct
    FROM live
),
scores AS (
    SELECT bundle_version, is_late_delivery, round(probability, 9) AS score
    FROM saved_model_scoring
    JOIN live USING (order_id)
    WHERE in_cohort
),
contests AS (
    SELECT bundle_version, avg((sign(late.score - on_time.score) + 1) / 2) AS auc
    FROM scores AS late
    JOIN scores AS on_time USING (bundle_version)
    WHERE late.is_late_delivery = 1 AND on_time.is_late_delivery = 0
    GROUP BY bundle_version
)
SELECT bundle_version, sizes.*, auc FROM model_bundles LEFT JOIN contests USING (bundle_version), sizes
