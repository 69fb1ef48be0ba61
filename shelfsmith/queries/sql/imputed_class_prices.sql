-- uses: export_elasticity_data class_price_screen
WITH run_weeks AS (
    SELECT DISTINCT store_id, div_group, cal_week
    FROM export_elasticity_data JOIN class_price_screen USING (store_id, div_group, class_key) WHERE kept
)
SELECT store_id, class_key, cal_week, div_group, log_units,
       coalesce(d.log_price, mean_log_price) AS log_price, d.log_price IS NULL AS imputed
FROM class_price_screen
JOIN run_weeks USING (store_id, div_group)
LEFT JOIN export_elasticity_data d USING (store_id, div_group, class_key, cal_week)
WHERE kept
