-- uses: validate_price_feed
WITH starts AS (
    SELECT store_id, product_id, sku_no, start_date, min(price) AS price,
           lag(min(price)) OVER (PARTITION BY store_id, product_id, sku_no ORDER BY start_date) AS previous_price
    FROM validate_price_feed
    WHERE bad_field IS NULL AND price > 0
    GROUP BY store_id, product_id, sku_no, start_date
), sales AS (
    SELECT store_id, floor(sku_id / 1000)::BIGINT AS product_id,
           sku_id - 1000 * floor(sku_id / 1000)::BIGINT AS sku_no, tran_date, units
    FROM pos_lines
    WHERE chain_code = 'S' AND tran_type = 'S' AND units > 0
), sold AS (
    SELECT starts.*,
           coalesce(sum(units) FILTER (tran_date - start_date BETWEEN -14 AND -1), 0)::BIGINT AS units_before,
           coalesce(sum(units) FILTER (tran_date - start_date BETWEEN 0 AND 13), 0)::BIGINT AS units_after
    FROM starts LEFT JOIN sales USING (store_id, product_id, sku_no)
    GROUP BY ALL
)
SELECT *,
       (units_after - units_before) / nullif(units_after + units_before, 0)
           / nullif((price - previous_price) / (price + previous_price), 0) AS arc_elasticity
FROM sold
