-- uses: weekly_store_ranges
SELECT *,
       row_number() OVER (PARTITION BY level, div_no, product_type, level_key, season, season_status
                          ORDER BY fingerprint) AS range_no,
       concat_ws('_', level, if(level = 'prd', div_no::VARCHAR, level_key), product_type, season, season_status)
           AS prefix
FROM (SELECT DISTINCT * EXCLUDE (store_id, fiscal_week) FROM weekly_store_ranges WHERE COLUMNS(*) IS NOT NULL)
