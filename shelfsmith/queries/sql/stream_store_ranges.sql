-- uses: stock_by_status
WITH stocked AS (
    SELECT store_id, fiscal_week, sku_id, div_no, div_no || '-' || product_id || '-' || season_code AS label
    FROM stock_by_status JOIN products USING (product_id) GROUP BY ALL HAVING sum(on_hand) > 0
)
SELECT store_id, fiscal_week, div_no, count(DISTINCT label) AS product_count,
       string_agg(DISTINCT label, ',' ORDER BY label) AS fingerprint
FROM stocked
WHERE label IS NOT NULL
GROUP BY ALL
