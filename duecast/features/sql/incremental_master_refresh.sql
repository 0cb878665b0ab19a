-- The final master rows beside what seller history said of them after each of four loads.
-- uses: master_table
WITH loaded AS (
    SELECT
        *,
        (order_delivered_customer_date >= '2018-06-01')::INT + (order_delivered_customer_date >= '2018-07-01')::INT
            + (order_delivered_customer_date >= '2018-08-01')::INT AS load_no
    FROM master_table
),
states AS (
    SELECT
        order_id,
        after_load,
        count(main_seller_id) OVER earlier AS n,
        avg(is_late_delivery) OVER earlier AS rate,
        avg(is_late_delivery) OVER (PARTITION BY after_load) AS overall
    FROM loaded
    JOIN range(4) AS loads (after_load) ON load_no <= after_load
    WINDOW earlier AS (
        PARTITION BY after_load, main_seller_id ORDER BY order_purchase_timestamp, order_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
),
courses AS (
    SELECT
        order_id,
        arg_min(if(n > 0, rate, overall), after_load) AS first_late_rate_hist,
        (count(DISTINCT n) - 1)::INT AS n_corrections
    FROM states
    GROUP BY order_id
)
SELECT
    order_id, load_no, first_late_rate_hist, n_corrections, main_seller_id, is_late_delivery, approval_ratio,
    approval_bin, approval_delay_flag, seller_late_rate_hist, seller_total_orders_hist, seller_is_experienced,
    risk_score
FROM loaded
JOIN courses USING (order_id)
