-- Eight graded factors per valid quote.
-- uses: quote_features
WITH impacts AS (
    SELECT
        quote_id,
        region_risk_score / 3 AS region,
        logistic_complexity / 3 AS complexity,
        high_risk_day::DOUBLE AS risky_day,
        if(is_boleto = 1, 0.9, 0.1)::DOUBLE AS payment,
        is_short_promise::DOUBLE AS short_promise,
        complex_route::DOUBLE AS complex_route,
        least(freight_ratio, 1) AS freight,
        if(tiene_varios_vendedores = 1, 0.8, 0.1)::DOUBLE AS multi_seller
    FROM quote_features
)
SELECT *, CASE WHEN impact > 0.65 THEN 'high' WHEN impact > 0.35 THEN 'medium' ELSE 'low' END AS grade
FROM impacts UNPIVOT (impact FOR factor IN (COLUMNS(* EXCLUDE (quote_id))))
