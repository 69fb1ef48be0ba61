SELECT store_id,
       CASE WHEN p.product_id IS NULL THEN 'unknown_product'
            WHEN sku_id IS NULL OR floor(sku_id / 1000) <> p.product_id THEN 'bad_sku'
            WHEN l.units IS NULL THEN 'no_units'
            WHEN unit_price IS NULL THEN 'no_price'
            WHEN fiscal_week IS NULL OR cal_date IS NULL OR fiscal_week <> fiscal_year * 100 + week_no
                THEN 'wrong_week'
            ELSE 'ok'
       END AS status,
       count(*) AS line_count, sum(coalesce(l.units, 0))::BIGINT AS units
FROM pos_lines l
LEFT JOIN products p ON p.product_id = l.product_id
LEFT JOIN fiscal_calendar ON cal_date = tran_date
GROUP BY ALL
