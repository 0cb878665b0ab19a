-- Features of the purchase time.
-- uses: closed_orders
SELECT
    order_id,
    (isodow(bought) - 1)::INT AS purchase_weekday,
    hour(bought)::INT AS purchase_hour,
    (purchase_hour > 6)::INT + (purchase_hour > 14)::INT + (purchase_hour > 18)::INT AS bin_hora,
    (dayname(bought) IN ('Saturday', 'Sunday'))::INT AS is_weekend,
    (purchase_hour NOT BETWEEN 8 AND 17)::INT AS is_off_hours,
    (is_weekend = 1 OR dayname(bought) = 'Friday' AND purchase_hour >= 16)::INT AS high_risk_day,
    ceil(day(bought) / 7)::INT AS semana_del_mes,
    (month(bought) >= 11)::INT AS is_peak_season,
    (
        strftime(bought, '%m-%d') IN ('01-01', '04-21', '05-01', '09-07', '10-12', '11-02', '11-15', '12-25')
    )::INT AS is_festivo,
    purchase_weekday * purchase_hour AS weekday_x_hour
FROM (SELECT order_id, order_purchase_timestamp AS bought FROM closed_orders)
