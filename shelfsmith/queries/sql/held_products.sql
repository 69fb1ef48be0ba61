-- The products that each store held in 2017.
SELECT DISTINCT store_id, floor(sku_id / 1000)::BIGINT AS product_id
FROM weekly_stock
WHERE stock_type = 'H' AND units > 0 AND year(week_end) = 2017
