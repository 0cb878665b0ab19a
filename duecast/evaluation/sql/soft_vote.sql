-- The weighted mean of the members' scores.
-- uses: scored_orders
WITH members (model_name, weight) AS (VALUES ('logreg', 1), ('forest', 1.5), ('boost_shallow', 2), ('boost_leaf', 2)),
blended AS (
    SELECT
        order_id,
        split,
        is_late_delivery,
        count(*)::INT AS n_members,
        round(sum(weight * score) / sum(weight), 9) AS mean
    FROM scored_orders
    JOIN members USING (model_name)
    GROUP BY ALL
)
SELECT * EXCLUDE (mean), mean AS score, mean >= 0.5 AS is_alert FROM blended
