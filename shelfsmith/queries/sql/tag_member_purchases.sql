-- uses: member_week_purchases store_week_range_tags
WITH matched AS (
    SELECT p.*, a AS filing,
           any_value(range_tag) FILTER (level = 'cls'
               AND level_key = a.div_no || '_' || a.line_no || '_' || a.class_no) AS class_tag,
           any_value(range_tag) FILTER (level = 'ima' AND level_key = a.attr_type) AS attr_tag,
           any_value(range_tag) FILTER (level = 'prd') AS type_tag,
           any_value(range_tag) FILTER (level = 'ln' AND level_key = a.div_no || '_' || a.line_no) AS line_tag
    FROM member_week_purchases p
    JOIN (SELECT DISTINCT * FROM product_attrs) a ON a.product_ref = p.product_id::VARCHAR
    JOIN store_week_range_tags t
      ON t.store_id = p.store_id AND t.fiscal_week = p.fiscal_week AND t.div_no = p.div_no
     AND t.product_type = a.product_type AND t.season = p.season AND t.season_status = p.season_status
    GROUP BY ALL
)
SELECT member_id, fiscal_week, store_id, ringing_store_id, sold_status, sku_id, product_id,
       class_tag, attr_tag, type_tag, line_tag, '_ALL_' AS all_tag, filing.product_type AS product_type,
       div_no, line_no, class_no, season_code, season, season_status, product_label,
       units, net_amt, gross_amt, margin_amt, earn_amt, burn_amt
FROM matched
WHERE COLUMNS('_tag$') IS NOT NULL
