-- uses: sku_week_min_price
SELECT s.store_id, bu_no, div_no, line_no, class_no, start_week,
       lead(start_week, 1, 999999)
           OVER (PARTITION BY s.store_id, bu_no, div_no, line_no, class_no ORDER BY start_week) AS next_week,
       ln(avg(min_price)) AS log_price
FROM sku_week_min_price p
JOIN (SELECT DISTINCT store_id, similar_store_id FROM similar_stores) s ON s.similar_store_id = p.store_id
WHERE min_price > 0
GROUP BY s.store_id, bu_no, div_no, line_no, class_no, start_week
