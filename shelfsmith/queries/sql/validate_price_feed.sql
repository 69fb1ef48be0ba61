WITH trimmed AS (SELECT trim(COLUMNS(* EXCLUDE (loaded_at)), ' ') FROM price_feed), typed AS (
    SELECT if(regexp_full_match(store_nbr, '[0-9]{1,18}'), store_nbr, NULL)::BIGINT AS store_id,
           if(regexp_full_match(div_nbr, '[0-9]{1,18}'), div_nbr, NULL)::BIGINT AS div_no,
           if(regexp_full_match(item_nbr, '[0-9]{1,18}'), item_nbr, NULL)::BIGINT AS item_no,
           if(regexp_full_match(sku_nbr, '[0-9]{1,18}'), sku_nbr, NULL)::BIGINT AS sku_no,
           if(regexp_full_match(product_nbr, '[0-9]{1,18}'), product_nbr, NULL)::BIGINT AS product_id,
           if(regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND start_date >= '0001',
              TRY_CAST(start_date AS DATE), NULL) AS start_date,
           if(regexp_full_match(price, '-?[0-9]+(\.[0-9]+)?'), price, NULL)::DOUBLE AS price
    FROM trimmed
)
SELECT *,
       CASE WHEN store_id IS NULL THEN 'store_nbr' WHEN div_no IS NULL THEN 'div_nbr'
            WHEN item_no IS NULL THEN 'item_nbr' WHEN sku_no IS NULL THEN 'sku_nbr'
            WHEN product_id IS NULL THEN 'product_nbr' WHEN start_date IS NULL THEN 'start_date'
            WHEN price IS NULL THEN 'price'
       END AS bad_field
FROM typed
