-- uses: imputed_class_prices
WITH weeks AS (
    SELECT * FROM imputed_class_prices WHERE log_units IS NOT NULL
    QUALIFY cal_week < max(cal_week) OVER (PARTITION BY store_id, class_key)
), spans AS (
    SELECT store_id, class_key, s.cal_week AS week_start, e.cal_week AS week_end,
           regr_slope(e.log_units, e.log_price) OVER w AS raw_slope,
           max(e.log_price) OVER w - min(e.log_price) OVER w AS span
    FROM weeks s JOIN weeks e USING (store_id, class_key)
    WHERE e.cal_week >= s.cal_week
    WINDOW w AS (PARTITION BY store_id, class_key, s.cal_week ORDER BY e.cal_week)
    QUALIFY count(*) OVER w >= 4
), slopes AS (
    SELECT *, if(span < 1e-6 OR abs(raw_slope) < 1e-6, 0, raw_slope) AS slope,
           min(slope) OVER (PARTITION BY store_id, class_key) AS lowest
    FROM spans
), chosen AS (
    SELECT store_id, class_key, count(*) AS windows,
           min(struct_pack(week_start, week_end, slope)) FILTER (lowest < 0 AND slope <= lowest * (1 - 1e-6)) AS best
    FROM slopes GROUP BY ALL
)
SELECT store_id, class_key, windows, best.slope AS own_elasticity, best.week_start, best.week_end FROM chosen
