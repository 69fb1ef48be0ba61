-- uses: weekly_store_ranges range_dictionary
WITH dated AS (
    SELECT d.*, min(fiscal_week) > 201726 AS is_new
    FROM range_dictionary d NATURAL JOIN weekly_store_ranges GROUP BY ALL
)
SELECT * REPLACE (row_number() OVER (PARTITION BY level, div_no, product_type, level_key, season, season_status
                                     ORDER BY is_new, fingerprint) AS range_no)
FROM dated
