-- uses: range_candidates class_pair_factors
WITH valued AS (
    SELECT c.store_id, c.product_id, c.div_group, c.kind,
           any_value(c.potential_profit) * coalesce(product(factor), 1) AS value
    FROM range_candidates c
    LEFT JOIN range_candidates other
           ON other.store_id = c.store_id AND other.div_group = c.div_group
          AND other.kind = 'existing' AND other.product_id <> c.product_id
    LEFT JOIN class_pair_factors f
           ON f.store_id = c.store_id AND f.class_key = c.class_key AND f.price_class = other.class_key
    GROUP BY ALL
)
SELECT store_id, product_id, div_group, ln(value) AS log_value,
       ln(value + sum(if(kind = 'existing', value, 0)) OVER (PARTITION BY store_id, div_group)) AS log_range_value
FROM valued
QUALIFY kind = 'new'
