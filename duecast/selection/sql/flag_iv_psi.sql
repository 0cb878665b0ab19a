-- Information value and validation drift of the flags, with one bin for 0 and one for 1.
-- uses: feature_values
WITH flags AS (
    SELECT *, number > 0 AS is_raised
    FROM feature_values
    WHERE regexp_matches(feature, '^is_|^has_|_flag$') OR feature IN (
        'high_risk_day', 'same_state', 'complex_route', 'carrito_complejo', 'tiene_varios_vendedores',
        'seller_is_experienced'
    )
),
shares AS (
    SELECT
        feature,
        count(number) FILTER (in_base) > 10 AS is_measurable,
        coalesce(nullif(avg((is_raised = bin)::INT) FILTER (in_base AND is_late_delivery = 1), 0), 1e-6) AS late,
        coalesce(nullif(avg((is_raised = bin)::INT) FILTER (in_base AND is_late_delivery = 0), 0), 1e-6) AS on_time,
        coalesce(nullif(avg((is_raised = bin)::INT) FILTER (in_base), 0), 1e-4) AS base,
        coalesce(nullif(avg((is_raised = bin)::INT) FILTER (split = 'val'), 0), 1e-4) AS val
    FROM flags, (VALUES (false), (true)) AS bins (bin)
    GROUP BY feature, bin
)
SELECT
    feature,
    sum((late - on_time) * ln(late / on_time)) AS iv,
    sum(if(is_measurable, (base - val) * ln(base / val), 0)) AS psi
FROM shares
GROUP BY feature
