-- uses: weekly_sku_fact product_seasons
SELECT DISTINCT store_id, fiscal_week, product_id, div_no, product_type, attr_type, class_path, line_path,
       coalesce(p.season, 'special') AS season,
       if(p.season <> 'special', if(fiscal_week // 100 <= season_year, 'current', 'aged'), 'special')
           AS season_status,
       div_no || '-' || product_id || '-' || season_code AS product_label
FROM weekly_sku_fact LEFT JOIN product_seasons p USING (product_id)
WHERE sold_units > 0 OR received_units > 1 OR (on_hand > 0 AND fiscal_week BETWEEN 201701 AND 201799)
