-- uses: retail_sales
SELECT store_id, fiscal_week, sku_id, count(*) AS line_count, sum(if(units = 0, 1, units))::BIGINT AS sold_units
FROM retail_sales
WHERE tran_date >= DATE '2017-01-01' AND fiscal_week > 201700 AND sku_id IS NOT NULL
GROUP BY ALL
