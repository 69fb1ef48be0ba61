-- uses: season_sales similar_member_pool
SELECT p.store_id, product_id, pool_size, count(DISTINCT member_id) AS buyers, sum(l.units)::BIGINT AS units,
       count(DISTINCT l.store_id) AS source_store_count,
       array_to_string(list_sort(list(DISTINCT l.store_id)), ',') AS source_stores
FROM similar_member_pool p JOIN season_sales l ON member_id = similar_member_id AND l.store_id <> p.store_id
GROUP BY ALL
HAVING sum(l.units) > 0
