-- The 65 candidate features in the master table's order, with their roles.
-- uses: master_table
SELECT
    column_name AS feature,
    row_number() OVER () AS feature_no,
    CASE
        WHEN column_type = 'VARCHAR' THEN 'categorical'
        WHEN feature IN (
            'estimated_delivery_days', 'approval_ratio', 'distance_km', 'total_weight_g', 'avg_weight_g', 'volume_cm3',
            'density_gcm3', 'total_price', 'total_freight', 'total_payment', 'freight_ratio', 'price_per_item',
            'log_total_weight', 'log_volume_cm3', 'log_total_payment', 'risk_score', 'region_x_complexity',
            'distance_x_complexity', 'weekday_x_hour', 'seller_late_rate_hist', 'seller_total_orders_hist',
            'max_dimension_cm', 'freight_per_kg'
        ) THEN 'numeric'
        WHEN feature IN (
            'region_risk_score', 'logistic_complexity', 'freight_category', 'purchase_weekday', 'purchase_hour',
            'bin_hora', 'semana_del_mes', 'approval_bin'
        ) THEN 'ordinal'
        ELSE 'unchanged'
    END AS feature_role,
    feature IN (
        'approval_ratio', 'total_weight_g', 'freight_ratio', 'volume_cm3', 'density_gcm3', 'total_price',
        'total_freight', 'estimated_delivery_days', 'total_payment', 'price_per_item', 'max_dimension_cm',
        'freight_per_kg', 'weekday_x_hour'
    ) AS is_clipped
FROM (UNPIVOT (SELECT typeof(min(COLUMNS(*))) FROM master_table) ON COLUMNS(*) INTO NAME column_name VALUE column_type)
WHERE NOT regexp_matches(column_name, '^order_|_id$|_prefix$')
    AND column_name NOT IN ('customer_city', 'review_score', 'is_late_delivery', 'delay_days', 'approval_hours_raw')
