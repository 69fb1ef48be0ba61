-- uses: products_to_introduce product_receipt_totals product_week_stock
SELECT store_id, product_id, pool_size, coalesce(max(on_hand), 0) AS peak_on_hand
FROM products_to_introduce
LEFT JOIN product_receipt_totals USING (store_id, product_id)
LEFT JOIN product_week_stock USING (store_id, product_id)
WHERE received_units IS NULL
GROUP BY ALL
HAVING peak_on_hand < 6
