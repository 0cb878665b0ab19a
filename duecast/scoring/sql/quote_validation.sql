-- The fields of each quote that break the form's rules.
WITH checked AS (
    SELECT
        quote_id,
        list_contains(states, customer_state) AS customer_state,
        list_contains(states, seller_state) AS seller_state,
        main_payment_type IN ('credit_card', 'boleto', 'voucher', 'debit_card') AS main_payment_type,
        estimated_delivery_days BETWEEN 1 AND 45 AS estimated_delivery_days,
        total_items BETWEEN 1 AND 20 AS total_items,
        unique_sellers BETWEEN 1 AND 5 AS unique_sellers,
        total_weight_g BETWEEN 50 AND 50000 AS total_weight_g,
        volume_cm3 BETWEEN 100 AND 500000 AS volume_cm3,
        max_dim_cm IS NULL OR max_dim_cm BETWEEN 5 AND 150 AS max_dim_cm,
        max_installments BETWEEN 1 AND 24 AS max_installments,
        payment_methods BETWEEN 1 AND 3 AS payment_methods,
        total_price BETWEEN 10 AND 15000 AS total_price,
        total_freight BETWEEN 5 AND 500 AS total_freight,
        total_payment BETWEEN 15 AND 15500 AS total_payment,
        purchase_weekday BETWEEN 0 AND 6 AS purchase_weekday,
        purchase_hour BETWEEN 0 AND 23 AS purchase_hour,
        purchase_month BETWEEN 1 AND 12 AS purchase_month
    FROM (SELECT DISTINCT * FROM quote_requests), (
        SELECT string_split('AC AL AM AP BA CE DF ES GO MA MG MS MT PA PB PE PI PR RJ RN RO RR RS SC SE SP TO', ' ')
    ) AS codes (states)
)
SELECT
    quote_id,
    bool_and(passes IS TRUE) AS is_valid,
    coalesce(string_agg(field, ',' ORDER BY field) FILTER (passes IS NOT TRUE), '') AS failed_fields
FROM checked UNPIVOT INCLUDE NULLS (passes FOR field IN (COLUMNS(* EXCLUDE (quote_id))))
GROUP BY quote_id
