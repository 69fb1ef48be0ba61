-- uses: validate_price_feed
SELECT store_id, product_id, sku_no, start_date, price
FROM validate_price_feed
WHERE bad_field IS NULL AND price > 0
QUALIFY row_number() OVER (PARTITION BY store_id, product_id, sku_no ORDER BY start_date DESC, price) = 1
