-- Features of the goods.
-- uses: closed_orders, item_totals
SELECT
    order_id,
    coalesce(avg_length_cm * avg_height_cm * avg_width_cm, 0) AS volume_cm3,
    if(volume_cm3 > 0, total_weight_g / volume_cm3, NULL) AS density_gcm3,
    greatest(max_length_cm, max_height_cm, max_width_cm) AS max_dimension_cm,
    if(max_dimension_cm > 60, 1, 0) AS has_oversized_item,
    if(avg_weight_g > 5000, 1, 0) AS is_heavy,
    CASE
        WHEN main_category IN (
            'air_conditioning', 'computers', 'construction_tools_lights', 'electronics', 'furniture_decor',
            'garden_tools', 'home_comfort', 'home_confort', 'housewares', 'office_furniture', 'small_appliances'
        ) THEN 3
        WHEN main_category IN (
            'arts_and_craftmanship', 'baby', 'books_general_interest', 'fashion_female_clothing',
            'fashion_male_clothing', 'food_drink', 'health_beauty', 'perfumery', 'stationery', 'toys'
        ) THEN 1
        ELSE 2
    END AS logistic_complexity,
    if(total_items > 2, 1, 0) AS carrito_complejo,
    if(unique_sellers > 1, 1, 0) AS tiene_varios_vendedores,
    if(total_weight_g <= -1, NULL, ln(1 + coalesce(total_weight_g, 0))) AS log_total_weight,
    if(volume_cm3 <= -1, NULL, ln(1 + volume_cm3)) AS log_volume_cm3
FROM closed_orders
LEFT JOIN item_totals USING (order_id)
