WITH bought AS (
    SELECT member_id, product_id, count(*) OVER (PARTITION BY member_id) AS size
    FROM pos_lines
    WHERE chain_code = 'S' AND tran_type = 'S' AND units > 0 AND member_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY member_id, product_id
    QUALIFY size >= 3
), distances AS (
    SELECT a.member_id, b.member_id AS similar_member_id, 1 - count(*) / (a.size + b.size - count(*)) AS set_distance
    FROM bought a JOIN bought b ON a.product_id = b.product_id AND a.member_id <> b.member_id
    GROUP BY a.member_id, b.member_id, a.size, b.size
)
SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY set_distance, similar_member_id)::INT AS neighbour_rank
FROM distances
WHERE set_distance <= 0.75
QUALIFY neighbour_rank <= 10
