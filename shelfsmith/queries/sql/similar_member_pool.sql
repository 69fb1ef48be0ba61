-- uses: nearest_similar_members
SELECT n.*, store_desc AS top_store_desc, count(*) OVER (PARTITION BY n.store_id) AS pool_size
FROM (SELECT DISTINCT store_id, similar_member_id, top_store_id FROM nearest_similar_members) n
LEFT JOIN stores ON stores.store_id = top_store_id
