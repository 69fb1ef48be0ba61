-- uses: optimize_store_ranges
SELECT store_id, product_id, div_group, 104 AS bu_no, 'fw' AS season, kind, pick_rank, decision,
       expected_units, expected_revenue, expected_margin
FROM optimize_store_ranges
WHERE store_id = (SELECT min(store_id) FROM stores) AND div_group = '41_43'
