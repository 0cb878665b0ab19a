-- The main seller's record over the orders delivered before the purchase.
-- uses: closed_orders, item_totals, dated_orders
WITH sold AS (
    SELECT
        order_id,
        main_seller_id,
        is_late_delivery,
        order_purchase_timestamp AS bought,
        order_delivered_customer_date AS delivered
    FROM closed_orders
    JOIN dated_orders USING (order_id, order_purchase_timestamp)
    LEFT JOIN item_totals USING (order_id)
)
SELECT
    sold.order_id,
    sold.main_seller_id,
    coalesce(avg(known.is_late_delivery), (SELECT avg(is_late_delivery) FROM closed_orders)) AS seller_late_rate_hist,
    count(known.order_id) AS seller_total_orders_hist,
    (count(known.order_id) > 50)::INT AS seller_is_experienced
FROM sold
LEFT JOIN sold AS known ON known.main_seller_id = sold.main_seller_id AND known.delivered < sold.bought
GROUP BY sold.order_id, sold.main_seller_id
