-- uses: pool_purchases_elsewhere store_member_purchases
SELECT store_id, product_id, bu_no, div_no, line_no, class_no, pool_size, buyers, units
FROM pool_purchases_elsewhere
ANTI JOIN store_member_purchases USING (store_id, product_id)
JOIN products USING (product_id)
