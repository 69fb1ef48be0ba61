-- uses: optimize_store_ranges prepared_range_products
SELECT store_id, product_id, div_group, div_name, line_name, class_name, item_no, description,
       list_price, unit_cost, donor_store_id, price, kind, pick_rank, decision,
       expected_units, expected_revenue, expected_margin
FROM optimize_store_ranges
JOIN prepared_range_products USING (store_id, product_id, div_group, kind)
JOIN products USING (product_id)
