-- uses: prepared_range_products product_potential_profit greedy_range_choice
SELECT store_id, product_id, r.div_group, units, scaled_units, price, potential_profit, r.kind,
       if(v.kind IS NULL, NULL, coalesce(g.pick_rank, 0)) AS pick_rank,
       CASE v.kind WHEN 'existing' THEN if(g.pick_rank > 0, 'Both', 'Current')
                   WHEN 'new' THEN if(g.pick_rank > 0, 'Optim', 'None')
       END AS decision,
       CASE WHEN decision = 'Optim' THEN scaled_units WHEN decision IS NOT NULL THEN units END AS expected_units,
       expected_units * price AS expected_revenue, expected_units * (price - unit_cost) AS expected_margin
FROM prepared_range_products r
JOIN products USING (product_id)
LEFT JOIN product_potential_profit v USING (store_id, product_id)
LEFT JOIN greedy_range_choice g USING (store_id, product_id)
