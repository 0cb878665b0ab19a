-- Orders with their date texts parsed. A text counts only if printing the parsed moment gives it back.
SELECT
    order_id,
    customer_id,
    order_status,
    CASE WHEN length(COLUMNS('^order_.*_(timestamp|at|date)$')) = 19
        AND strftime(try_cast(COLUMNS('^order_.*_(timestamp|at|date)$') AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')
            = COLUMNS('^order_.*_(timestamp|at|date)$')
        THEN try_cast(COLUMNS('^order_.*_(timestamp|at|date)$') AS TIMESTAMP) END
FROM shop_orders
