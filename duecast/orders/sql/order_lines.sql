-- Order lines with their product, NaN as null, numbered from the dearest.
SELECT
    order_id,
    product_id,
    seller_id,
    nullif(price, 'NaN') AS price,
    nullif(freight_value, 'NaN') AS freight,
    nullif(product_weight_g, 'NaN') AS weight_g,
    nullif(product_length_cm, 'NaN') AS length_cm,
    nullif(product_height_cm, 'NaN') AS height_cm,
    nullif(product_width_cm, 'NaN') AS width_cm,
    product_category_name_english AS category,
    row_number() OVER (
        PARTITION BY order_id ORDER BY nullif(order_items.price, 'NaN') DESC NULLS LAST, order_item_id
    ) AS line_rank
FROM order_items
LEFT JOIN products USING (product_id)
LEFT JOIN category_names USING (product_category_name)
