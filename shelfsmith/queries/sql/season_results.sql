-- uses: optimize_store_ranges compared_products product_potential_profit
-- The rows of one season's result files.
SELECT store_id, product_id, d.div_group, d.kind, pick_rank, decision, bu_no, div_no, div_name, line_no,
       line_name, class_no, class_name, item_no, description, list_price, unit_cost, donor_store_id,
       member_count, max_member_count, donor_units, donor_div_units, store_div_units, d.units, c.sell_through,
       paid_price, price_share, d.scaled_units, d.price, potential_units, d.potential_profit,
       expected_units, expected_revenue, expected_margin
FROM optimize_store_ranges d
JOIN compared_products c USING (store_id, product_id)
LEFT JOIN product_potential_profit USING (store_id, product_id)
