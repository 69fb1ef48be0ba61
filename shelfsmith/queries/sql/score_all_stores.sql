-- uses: optimize_store_ranges stores_to_score
SELECT store_id, product_id, div_group, 103 AS bu_no, 'fw' AS season, kind, pick_rank, decision,
       expected_units, expected_revenue, expected_margin
FROM optimize_store_ranges JOIN stores_to_score USING (store_id)
WHERE div_group = '38'
