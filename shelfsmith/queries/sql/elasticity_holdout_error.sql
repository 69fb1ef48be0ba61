-- uses: export_elasticity_data
WITH priced AS (SELECT * FROM export_elasticity_data WHERE class_key IS NOT NULL AND log_price IS NOT NULL),
models AS (
    SELECT store_id, class_key, count(*) AS train_weeks, avg(log_price) AS mean_x, avg(log_units) AS mean_y,
           if(max(log_price) - min(log_price) < 1e-6 OR abs(regr_slope(log_units, log_price)) < 1e-6,
              0, regr_slope(log_units, log_price)) AS slope
    FROM priced WHERE cal_week < 201800 GROUP BY ALL HAVING count(*) >= 4
), errors AS (
    SELECT store_id, class_key, train_weeks, count(*) AS test_weeks, slope,
           sqrt(avg((log_units - mean_y - slope * (log_price - mean_x)) ** 2)) AS model_error,
           sqrt(avg((log_units - mean_y) ** 2)) AS flat_error
    FROM priced JOIN models USING (store_id, class_key) WHERE cal_week >= 201800 GROUP BY ALL
)
SELECT * REPLACE (if(model_error < 1e-9, 0, model_error) AS model_error,
                  if(flat_error < 1e-9, 0, flat_error) AS flat_error)
FROM errors
