-- Delivered orders with usable dates, labelled and assigned to a split.
-- uses: dated_orders
SELECT
    order_id,
    order_purchase_timestamp,
    (order_delivered_customer_date > order_estimated_delivery_date)::INT AS is_late_delivery,
    floor((epoch(order_delivered_customer_date) - epoch(order_estimated_delivery_date)) / 86400)::BIGINT AS delay_days,
    CASE
        WHEN order_purchase_timestamp BETWEEN '2016-09-15' AND '2018-01-31' THEN 'train'
        WHEN order_purchase_timestamp BETWEEN '2018-02-01' AND '2018-03-31' THEN 'val'
        WHEN order_purchase_timestamp BETWEEN '2018-04-01' AND '2018-05-31' THEN 'backtest'
        WHEN order_purchase_timestamp BETWEEN '2018-06-01' AND '2018-08-29' THEN 'live'
    END AS split
FROM dated_orders
WHERE order_status = 'delivered'
    AND order_estimated_delivery_date IS NOT NULL
    AND order_delivered_customer_date >= order_purchase_timestamp
