-- Promised days, and approval time relative to the median.
-- uses: closed_orders, dated_orders
WITH spans AS (
    SELECT
        order_id,
        floor((epoch(order_estimated_delivery_date) - epoch(order_purchase_timestamp)) / 86400) AS promised_days,
        (epoch(order_approved_at) - epoch(order_purchase_timestamp)) / 3600 AS approval_hours
    FROM dated_orders
    SEMI JOIN closed_orders USING (order_id)
)
SELECT
    order_id,
    least(greatest(promised_days, 0), 120)::INT AS estimated_delivery_days,
    (estimated_delivery_days < 10)::INT AS is_short_promise,
    approval_hours AS approval_hours_raw,
    if(approval_hours IS NULL, 1, least(greatest(approval_hours / typical, 0), 20)) AS approval_ratio,
    (approval_ratio > 0.5)::INT + (approval_ratio > 2)::INT AS approval_bin,
    (approval_ratio > 3)::INT AS approval_delay_flag
FROM spans, (SELECT greatest(median(approval_hours), 0.1) AS typical FROM spans)
