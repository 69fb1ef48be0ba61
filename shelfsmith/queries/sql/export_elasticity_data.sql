-- uses: class_week_demand class_price_intervals
SELECT d.* EXCLUDE (units, log_units), if(d.div_no IN (41, 43), '41_43', d.div_no::VARCHAR) AS div_group,
       d.bu_no || '_' || d.div_no || '_' || d.line_no || '_' || d.class_no AS class_key, log_units, log_price
FROM class_week_demand d
LEFT JOIN class_price_intervals p
       ON p.store_id = d.store_id AND p.bu_no = d.bu_no AND p.div_no = d.div_no AND p.line_no = d.line_no
      AND p.class_no = d.class_no AND start_week <= cal_week AND cal_week < next_week
