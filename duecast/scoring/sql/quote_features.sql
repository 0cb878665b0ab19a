-- The features of each valid quote.
-- uses: quote_validation
WITH signals AS (
    SELECT DISTINCT
        quote_requests.*,
        CASE
            WHEN customer_state IN ('AM', 'PA', 'RO', 'AC', 'RR', 'AP', 'TO') THEN 3
            WHEN customer_state IN ('BA', 'PE', 'MA', 'PI', 'CE', 'RN', 'PB', 'AL', 'SE') THEN 2
            ELSE 1
        END AS region,
        CASE
            WHEN main_category IN (
                'air_conditioning', 'computers', 'computers_accessories', 'construction_tools_lights', 'electronics',
                'furniture_decor', 'garden_tools', 'housewares', 'office_furniture', 'small_appliances'
            ) THEN 3
            WHEN main_category IN (
                'baby', 'books_general_interest', 'fashion_female_clothing', 'fashion_male_clothing', 'food_drink',
                'health_beauty', 'stationery', 'toys'
            ) THEN 1
            ELSE 2
        END AS complexity,
        (24 * purchase_weekday + purchase_hour >= 24 * 4 + 16)::INT AS risky_day,
        (region = 3 AND seller_state IN ('SP', 'RJ', 'MG'))::INT AS hard_route,
        (main_payment_type = 'boleto')::INT AS boleto,
        (total_freight / total_price > 0.5)::INT AS dear_freight,
        (
            2.5 * region + 1.5 * (complexity + risky_day + hard_route) + boleto
            + 0.5 * ((volume_cm3 > 200000)::INT + dear_freight)
        )::DOUBLE AS points
    FROM quote_requests
    JOIN quote_validation USING (quote_id)
    WHERE is_valid
)
SELECT
    quote_id,
    estimated_delivery_days,
    if(boleto = 1, 26, 2)::DOUBLE AS time_to_approve_hours,
    [500, 1800, 2800][region] AS distance_km,
    total_weight_g,
    total_weight_g / total_items AS avg_weight_g,
    volume_cm3,
    total_weight_g / volume_cm3 AS density_gcm3,
    total_price,
    total_freight,
    total_payment,
    total_freight / total_price AS freight_ratio,
    total_price / total_items AS price_per_item,
    ln(1 + total_weight_g) AS log_total_weight,
    ln(1 + volume_cm3) AS log_volume_cm3,
    ln(1 + total_payment) AS log_total_payment,
    least(round(points / 15 * 10, 2), 10) AS risk_score,
    region * complexity AS region_x_complexity,
    distance_km * complexity AS distance_x_complexity,
    purchase_weekday * purchase_hour AS weekday_x_hour,
    0.09::DOUBLE AS seller_late_rate_hist,
    100::BIGINT AS seller_total_orders_hist,
    coalesce(max_dim_cm, 30) AS max_dimension_cm,
    region AS region_risk_score,
    complexity AS logistic_complexity,
    1 + (freight_ratio >= 0.2)::INT + (freight_ratio >= 0.5)::INT AS freight_category,
    purchase_weekday,
    purchase_hour,
    purchase_month,
    ceil(purchase_month / 3)::INT AS purchase_quarter,
    risky_day AS high_risk_day,
    (purchase_weekday >= 5)::INT AS is_weekend,
    (purchase_hour NOT BETWEEN 8 AND 17)::INT AS is_off_hours,
    (purchase_month >= 11)::INT AS is_peak_season,
    (customer_state = seller_state)::INT AS same_state,
    1 - same_state AS interstate_flag,
    hard_route AS complex_route,
    (region > 1)::INT AS is_long_distance,
    (max_dimension_cm > 60)::INT AS has_oversized_item,
    (avg_weight_g > 5000)::INT AS is_heavy,
    (total_items > 2)::INT AS carrito_complejo,
    (unique_sellers > 1)::INT AS tiene_varios_vendedores,
    boleto AS is_boleto,
    (max_installments > 6)::INT AS is_high_installments,
    dear_freight AS high_freight_flag,
    (boleto = 1 AND max_installments > 3)::INT AS approval_delay_flag,
    (estimated_delivery_days < 10)::INT AS is_short_promise,
    1 AS seller_is_experienced
FROM signals
