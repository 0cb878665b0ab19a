-- Features of freight and payment.
-- uses: closed_orders, item_totals, payment_totals
SELECT
    order_id,
    if(total_price > 0, total_freight / total_price, 0) AS freight_ratio,
    if(total_items > 0, total_price / total_items, 0) AS price_per_item,
    if(main_payment_type = 'boleto', 1, 0) AS is_boleto,
    if(max_installments > 6, 1, 0) AS is_high_installments,
    if(total_payment <= -1, NULL, ln(1 + coalesce(total_payment, 0))) AS log_total_payment,
    if(freight_ratio > 0.5, 1, 0) AS high_freight_flag,
    1 + (freight_ratio > 0.2)::INT + (freight_ratio > 0.5)::INT AS freight_category,
    CASE
        WHEN total_weight_g IS NULL OR total_weight_g <= 0 THEN 0
        WHEN total_freight IS NOT NULL THEN least(greatest(total_freight / (total_weight_g / 1000), 0), 500)
    END AS freight_per_kg
FROM closed_orders
LEFT JOIN item_totals USING (order_id)
LEFT JOIN payment_totals USING (order_id)
