WITH skus AS (
    SELECT sku_id, floor(sku_id / 1000)::BIGINT AS product_id, count(*) AS fact_rows
    FROM (SELECT sku_id FROM pos_lines UNION ALL SELECT sku_id FROM weekly_stock
          UNION ALL SELECT sku_id FROM daily_receipts)
    WHERE sku_id IS NOT NULL GROUP BY ALL
), audited AS (
    SELECT *, product_id IN (SELECT product_id FROM products) AS in_products,
           (SELECT count(DISTINCT (group_no, business_no, div_no, line_no, subline_no, class_no))
            FROM sku_hier h WHERE h.sku_id = skus.sku_id AND chain_code = 'S') AS hier_places,
           (SELECT count(DISTINCT (product_type, attr_type))
            FROM product_attrs WHERE product_ref = skus.product_id::VARCHAR) AS attr_pairs
    FROM skus
)
SELECT * FROM audited WHERE NOT in_products OR hier_places <> 1 OR attr_pairs <> 1
