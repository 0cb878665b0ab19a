-- The main seller's record over all earlier purchases.
-- uses: closed_orders, item_totals
WITH counted AS (
    SELECT
        order_id,
        main_seller_id,
        count(main_seller_id) OVER earlier AS n,
        avg(is_late_delivery) OVER earlier AS rate,
        avg(is_late_delivery) OVER () AS overall
    FROM closed_orders
    LEFT JOIN item_totals USING (order_id)
    WINDOW earlier AS (
        PARTITION BY main_seller_id ORDER BY order_purchase_timestamp, order_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT
    order_id,
    main_seller_id,
    if(n > 0, rate, overall) AS seller_late_rate_hist,
    n AS seller_total_orders_hist,
    (n > 50)::INT AS seller_is_experienced
FROM counted
