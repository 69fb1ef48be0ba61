-- uses: compared_products
SELECT store_id, product_id, div_group, kind, donor_store_id, units, scaled_units, median_units
FROM compared_products
