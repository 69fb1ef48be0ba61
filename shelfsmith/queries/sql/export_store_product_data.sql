-- uses: best_donor_stores existing_product_sell_through
WITH both_kinds AS (
    SELECT *, 'new' AS kind, units AS donor_units FROM best_donor_stores
    UNION ALL BY NAME
    SELECT *, 'existing' AS kind, 0 AS donor_units, store_id AS donor_store_id FROM existing_product_sell_through
)
SELECT store_id, product_id, kind, donor_store_id, member_count, bu_no, div_no, div_name, line_no, line_name,
       class_no, class_name, item_no, description, list_price, unit_cost, units, donor_units, sell_through,
       paid_price, price_share, max_member_count, donor_div_units, store_div_units
FROM both_kinds JOIN products USING (product_id)
