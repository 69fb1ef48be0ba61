-- uses: export_elasticity_data
WITH keyed AS (SELECT * FROM export_elasticity_data WHERE class_key IS NOT NULL)
SELECT r.store_id, r.cal_week, r.class_key, price_class, r.div_group, r.log_units, cell.log_price
FROM keyed r
JOIN (SELECT DISTINCT store_id, div_group, class_key AS price_class FROM keyed) USING (store_id, div_group)
LEFT JOIN keyed cell ON cell.store_id = r.store_id AND cell.cal_week = r.cal_week AND cell.class_key = price_class
