-- uses: weekly_stock_by_status weekly_units_sold weekly_receipts
WITH received AS (
    SELECT store_id, fiscal_week, sku_id, sum(received_units)::BIGINT AS units, sum(received_cost) AS cost
    FROM weekly_receipts GROUP BY ALL
)
SELECT sku_id, business_no, s.div_no, s.line_no, subline_no, s.class_no, store_id, fiscal_week, week_end,
       product_type, attr_type, floor(sku_id / 1000)::BIGINT AS product_id,
       on_hand, unsellable, in_transit, on_order, coalesce(sold_units, 0) AS sold_units,
       coalesce(r.units, 0) AS received_units, round(coalesce(r.cost, 0), 2) AS received_cost,
       item_no, list_price,
       s.div_no || '_' || s.line_no || '_' || s.class_no AS class_path, s.div_no || '_' || s.line_no AS line_path
FROM weekly_stock_by_status s
LEFT JOIN weekly_units_sold USING (store_id, fiscal_week, sku_id)
LEFT JOIN received r USING (store_id, fiscal_week, sku_id)
LEFT JOIN products p ON p.product_id = floor(sku_id / 1000) AND p.div_no = s.div_no AND p.purge_date IS NULL
LEFT JOIN (SELECT DISTINCT product_ref, product_type, attr_type FROM product_attrs)
       ON product_ref = p.product_id::VARCHAR
