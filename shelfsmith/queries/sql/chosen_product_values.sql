-- uses: greedy_range_choice class_pair_factors
SELECT p.store_id, p.product_id, p.div_group, p.pick_rank, p.log_score AS log_entry_value,
       any_value(p.log_score) + coalesce(sum(ln(factor)), 0) AS log_final_value
FROM greedy_range_choice p
LEFT JOIN greedy_range_choice later
       ON later.store_id = p.store_id AND later.div_group = p.div_group AND later.pick_rank > p.pick_rank
LEFT JOIN class_pair_factors f
       ON f.store_id = p.store_id AND f.class_key = p.class_key AND f.price_class = later.class_key
GROUP BY ALL
