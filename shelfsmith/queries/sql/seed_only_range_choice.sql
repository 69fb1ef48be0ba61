-- uses: range_candidates class_pair_factors
WITH seeded AS (
    SELECT *, first(product_id) OVER w = product_id AS is_seed, first(class_key) OVER w AS price_class
    FROM range_candidates
    WINDOW w AS (PARTITION BY store_id, div_group ORDER BY round(potential_profit, 6) DESC, product_id)
), scored AS (
    SELECT seeded.*, potential_profit * if(is_seed, 1, coalesce(factor, 1)) AS score
    FROM seeded LEFT JOIN class_pair_factors USING (store_id, class_key, price_class)
)
SELECT store_id, product_id, div_group, class_key,
       row_number() OVER (PARTITION BY store_id, div_group
                          ORDER BY is_seed DESC, round(score, 6) DESC, product_id)::INT AS pick_rank,
       score
FROM scored
QUALIFY pick_rank <= slots
