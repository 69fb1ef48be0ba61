-- uses: export_elasticity_data
SELECT store_id, class_key, div_group,
       (row_number() OVER (PARTITION BY store_id, div_group ORDER BY class_key) - 1)::INT AS class_index,
       count(*) AS sold_weeks, count(log_price) AS priced_weeks, count(log_price) >= 30 AS kept,
       coalesce(avg(log_price), 0) AS mean_log_price
FROM export_elasticity_data
WHERE class_key IS NOT NULL
GROUP BY store_id, class_key, div_group
