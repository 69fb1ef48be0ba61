-- uses: class_price_screen own_elasticity_best_window
SELECT class_key, count(*) AS store_count, count(*) FILTER (kept) AS kept_stores,
       count(own_elasticity) AS fitted_stores, quantile_cont(own_elasticity, 0.25) AS p25,
       quantile_cont(own_elasticity, 0.5) AS p50, quantile_cont(own_elasticity, 0.75) AS p75
FROM class_price_screen LEFT JOIN own_elasticity_best_window USING (store_id, class_key)
GROUP BY ALL
