-- Sanity figures of the master table.
-- uses: master_table
WITH filled AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM master_table) ON COLUMNS(*) INTO NAME column_name VALUE n_values
)
SELECT
    count(*) AS n_rows,
    (SELECT count(*) FROM filled)::INT AS n_columns,
    count(*) - count(DISTINCT order_id) AS n_duplicate_orders,
    100 * sum(is_late_delivery) / count(*) AS late_pct,
    100 * (count(*) - (SELECT min(n_values) FROM filled)) / nullif(count(*), 0) AS worst_null_pct,
    if(count(*) > 0, (SELECT min_by(column_name, (n_values, column_name)) FROM filled), NULL) AS worst_null_column,
    min(risk_score) AS min_risk_score,
    max(risk_score) AS max_risk_score
FROM master_table
