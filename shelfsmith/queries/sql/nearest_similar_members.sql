-- uses: top_store_members
SELECT s.store_id, member_id,
       row_number() OVER (PARTITION BY s.store_id, member_id
                          ORDER BY avg_distance NULLS FIRST, similar_member_id, t.store_id)::INT AS neighbour_rank,
       similar_member_id, t.store_id AS top_store_id, avg_distance
FROM similar_members s JOIN top_store_members t USING (member_id)
QUALIFY neighbour_rank <= 10
