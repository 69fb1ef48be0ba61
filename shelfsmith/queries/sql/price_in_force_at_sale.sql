-- uses: validate_price_feed
WITH prices AS (
    SELECT store_id, product_id, sku_no, start_date, min(price) AS price
    FROM validate_price_feed WHERE bad_field IS NULL AND price > 0 GROUP BY ALL
), lines AS (
    SELECT store_id, tran_date, units, unit_price, floor(sku_id / 1000)::BIGINT AS product_id,
           sku_id - 1000 * floor(sku_id / 1000)::BIGINT AS sku_no
    FROM pos_lines WHERE tran_type = 'S' AND units > 0 AND unit_price IS NOT NULL
)
SELECT l.store_id, tran_date, count(*) AS line_count, count(*) FILTER (price IS NULL) AS unpriced,
       count(*) FILTER (price - unit_price > 0.005) AS paid_less,
       count(*) FILTER (unit_price - price > 0.005) AS paid_more,
       round(coalesce(sum(units * (price - unit_price)), 0), 2) AS gap_amt
FROM lines l
ASOF LEFT JOIN prices p
  ON p.store_id = l.store_id AND p.product_id = l.product_id AND p.sku_no = l.sku_no AND tran_date >= start_date
GROUP BY ALL
