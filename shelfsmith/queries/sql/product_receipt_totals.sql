SELECT store_id, floor(sku_id / 1000)::BIGINT AS product_id, sum(units)::BIGINT AS received_units
FROM (SELECT DISTINCT * EXCLUDE (week_end, loaded_at) FROM daily_receipts)
WHERE year(receipt_date) = 2017
GROUP BY ALL
