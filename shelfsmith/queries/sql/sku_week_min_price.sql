-- uses: validate_price_feed
SELECT store_id, f.div_no, f.item_no, sku_no, product_id, strftime(start_date, '%Y%U')::INT AS start_week,
       bu_no, line_no, class_no, min(price) AS min_price
FROM validate_price_feed f JOIN products USING (product_id)
WHERE bad_field IS NULL AND start_date BETWEEN DATE '2017-04-01' AND DATE '2018-03-31'
  AND bu_no BETWEEN 101 AND 105
GROUP BY ALL
