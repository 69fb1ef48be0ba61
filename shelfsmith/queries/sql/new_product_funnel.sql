-- uses: pool_purchases_elsewhere products_to_introduce eligible_new_products best_donor_stores
SELECT store_id,
       (SELECT count(*) FROM pool_purchases_elsewhere WHERE store_id = s.store_id) AS in_demand,
       (SELECT count(*) FROM products_to_introduce WHERE store_id = s.store_id) AS unsold,
       (SELECT count(*) FROM eligible_new_products WHERE store_id = s.store_id) AS untried,
       (SELECT count(DISTINCT product_id) FROM best_donor_stores WHERE store_id = s.store_id) AS donated
FROM stores s
