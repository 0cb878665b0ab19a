-- The five nearest other late train orders of each, by comparing every pair.
-- uses: feature_matrix
WITH late AS (SELECT order_id, features FROM feature_matrix WHERE split = 'train' AND is_late_delivery = 1),
pairs AS (
    SELECT late.order_id, other.order_id AS neighbour_id, list_distance(late.features, other.features) AS distance
    FROM late
    JOIN late AS other ON other.order_id != late.order_id
)
SELECT
    order_id,
    row_number() OVER (PARTITION BY order_id ORDER BY round(distance, 9), neighbour_id)::INT AS neighbour_no,
    neighbour_id,
    distance
FROM pairs
QUALIFY neighbour_no <= 5
