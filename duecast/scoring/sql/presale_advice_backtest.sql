-- The held-out orders as quotes, with the form's verdict and whether they would still have been late.
-- uses: master_table, closed_orders, saved_model_scoring
WITH held_out AS (
    SELECT * FROM master_table JOIN (SELECT order_id, split FROM closed_orders WHERE split <> 'train') USING (order_id)
),
quote_requests AS (
    SELECT
        order_id AS quote_id, customer_state, seller_state, estimated_delivery_days, total_items, unique_sellers,
        total_weight_g, volume_cm3, max_dimension_cm AS max_dim_cm, main_category, main_payment_type, max_installments,
        payment_methods, total_price, total_freight, total_payment, purchase_weekday, purchase_hour,
        month(order_purchase_timestamp) AS purchase_month
    FROM held_out
),
quote_validation AS ({{quote_validation}}),
quote_features AS ({{quote_features}}),
quote_scoring AS ({{quote_scoring}})
SELECT
    order_id,
    split,
    is_late_delivery,
    failed_fields,
    quote_scoring.probability AS form_probability,
    tier,
    buffer_days,
    (
        order_delivered_customer_date > order_estimated_delivery_date + to_days(buffer_days * (tier <> 'low')::INT)
    )::INT AS is_late_advised,
    saved.probability AS master_probability
FROM held_out
JOIN (SELECT * FROM saved_model_scoring WHERE bundle_version = '3.0.0') AS saved USING (order_id)
JOIN quote_validation ON quote_validation.quote_id = order_id
LEFT JOIN quote_scoring ON quote_scoring.quote_id = order_id
