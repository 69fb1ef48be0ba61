-- uses: carried_products
WITH levels AS (
    SELECT *, unnest(['prd', 'cls', 'ln', 'ima']) AS level,
           unnest(['', class_path, line_path, attr_type]) AS level_key
    FROM carried_products
)
SELECT store_id, fiscal_week, level, div_no, product_type, level_key, season, season_status,
       string_agg(DISTINCT product_label, ',' ORDER BY product_label) AS fingerprint
FROM levels
WHERE level IN ('prd', 'ima') OR product_type IS NOT NULL
GROUP BY ALL
