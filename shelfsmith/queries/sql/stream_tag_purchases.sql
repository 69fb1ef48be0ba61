-- uses: retail_sales product_seasons store_week_range_tags
WITH lines AS (
    SELECT l.*, div_no, season, product_type,
           if(season = 'special', 'special', if(fiscal_week // 100 <= season_year, 'current', 'aged'))
               AS season_status
    FROM retail_sales l JOIN products USING (product_id) JOIN product_seasons USING (product_id)
    LEFT JOIN (SELECT DISTINCT product_ref, product_type FROM product_attrs WHERE product_type IS NOT NULL)
           ON product_ref = product_id::VARCHAR
    WHERE member_id IS NOT NULL AND tran_date > DATE '2017-01-01' AND fiscal_week > 201700
)
SELECT ticket_id, member_id, store_id, fiscal_week, product_id, sku_id, units, product_type, range_tag AS type_tag
FROM lines
LEFT JOIN (SELECT * FROM store_week_range_tags WHERE level = 'prd')
    USING (store_id, fiscal_week, div_no, product_type, season, season_status)
