-- Each main seller's record over all closed orders.
-- uses: closed_orders, item_totals
SELECT
    main_seller_id,
    count(*) AS n_orders,
    sum(is_late_delivery)::BIGINT AS n_late,
    n_late / n_orders AS late_rate,
    (n_orders > 50)::INT AS seller_is_experienced,
    max(order_purchase_timestamp) AS last_purchase
FROM closed_orders
JOIN item_totals USING (order_id)
WHERE main_seller_id IS NOT NULL
GROUP BY main_seller_id
