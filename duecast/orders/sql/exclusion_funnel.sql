-- Orders removed by each rule, and left after it.
-- uses: dated_orders
WITH verdicts AS (
    SELECT CASE
        WHEN order_delivered_customer_date IS NULL THEN 1
        WHEN order_estimated_delivery_date IS NULL THEN 2
        WHEN order_purchase_timestamp IS NULL OR order_delivered_customer_date < order_purchase_timestamp THEN 3
        WHEN order_status IS DISTINCT FROM 'delivered' THEN 4
        WHEN order_purchase_timestamp >= '2018-08-01' THEN 5
        ELSE 6
    END AS removed_at
    FROM dated_orders
)
SELECT
    step_no,
    reason,
    (SELECT count(*) FROM verdicts WHERE removed_at = step_no) AS n_removed,
    (SELECT count(*) FROM verdicts WHERE removed_at > step_no) AS n_remaining
FROM (
    VALUES (1, 'no_delivery'), (2, 'no_promise'), (3, 'illogical_dates'), (4, 'not_delivered'), (5, 'censored')
) AS steps (step_no, reason)
