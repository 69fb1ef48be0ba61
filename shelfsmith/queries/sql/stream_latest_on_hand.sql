-- uses: stock_by_status
SELECT store_id, product_id, fiscal_week, sum(on_hand)::BIGINT AS on_hand
FROM stock_by_status
WHERE units > 0
GROUP BY store_id, product_id, fiscal_week
QUALIFY fiscal_week = max(fiscal_week) OVER (PARTITION BY store_id, product_id)
