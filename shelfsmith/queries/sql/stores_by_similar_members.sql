WITH counted AS (
    SELECT s.store_id, m.store_id AS other_store_id, count(DISTINCT m.member_id) AS shopper_count
    FROM similar_members s JOIN store_members m ON m.member_id = s.similar_member_id AND m.store_id <> s.store_id
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY shopper_count DESC, other_store_id)::INT AS store_rank,
       EXISTS (SELECT 1 FROM similar_stores s
               WHERE s.store_id = counted.store_id AND s.similar_store_id = other_store_id) AS listed
FROM counted
QUALIFY store_rank <= 10
