-- uses: held_products
WITH ranges AS (SELECT store_id, list(product_id) AS ids FROM held_products GROUP BY ALL)
SELECT s.*, coalesce(len(list_intersect(a.ids, b.ids)), 0) AS shared,
       coalesce(len(a.ids), 0) - shared AS only_store, coalesce(len(b.ids), 0) - shared AS only_similar,
       shared / nullif(shared + only_store + only_similar, 0) AS overlap
FROM (SELECT DISTINCT store_id, similar_store_id FROM similar_stores WHERE store_id <> similar_store_id) s
LEFT JOIN ranges a ON a.store_id = s.store_id
LEFT JOIN ranges b ON b.store_id = s.similar_store_id
