-- uses: export_store_product_data
-- One row per store and product, new ones scaled to the store and compared with its median product.
WITH single AS (
    SELECT *, if(div_no IN (41, 43), '41_43', div_no::VARCHAR) AS div_group,
           (store_div_units / nullif(donor_div_units, 0) * donor_units
            + member_count / nullif(max_member_count, 0) * donor_units) / 2 AS scaled_units
    FROM export_store_product_data
    WHERE div_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY store_id, product_id
                               ORDER BY kind, donor_store_id, member_count DESC NULLS LAST) = 1
), compared AS (
    SELECT *, median(units::DOUBLE) FILTER (kind = 'existing') OVER (PARTITION BY store_id, div_group)
                  AS median_units
    FROM single
)
SELECT * REPLACE (if(kind = 'new' AND scaled_units - median_units <= 1e-9, 'new-lessthanmedian', kind) AS kind)
FROM compared
WHERE kind = 'existing' OR scaled_units - median_units IS NOT NULL
