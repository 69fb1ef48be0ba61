-- uses: eligible_new_products chain_product_units
SELECT e.store_id, e.product_id, d.store_id AS donor_store_id, member_count, d.units,
       max(member_count) OVER (PARTITION BY e.store_id) AS max_member_count,
       d.div_units AS donor_div_units, own.div_units AS store_div_units
FROM eligible_new_products e
JOIN (SELECT DISTINCT * FROM similar_stores) s ON s.store_id = e.store_id
JOIN chain_product_units d ON d.store_id = s.similar_store_id AND d.product_id = e.product_id
LEFT JOIN (SELECT DISTINCT store_id, bu_no, div_no, div_units FROM chain_product_units) own
       ON own.store_id = e.store_id AND own.bu_no = d.bu_no AND own.div_no = d.div_no
QUALIFY d.units = max(d.units) OVER (PARTITION BY e.store_id, e.product_id)
