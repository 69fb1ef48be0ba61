-- uses: held_products
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY store_id) AS size FROM held_products)
SELECT a.store_id, b.store_id AS other_store_id, count(*) AS shared,
       count(*) / (a.size + b.size - count(*)) AS overlap
FROM sized a JOIN sized b ON a.product_id = b.product_id AND a.store_id < b.store_id
GROUP BY a.store_id, b.store_id, a.size, b.size
HAVING overlap >= 0.6
