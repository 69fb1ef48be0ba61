-- uses: greedy_range_choice seed_only_range_choice
SELECT store_id, div_group, count(*) AS picks,
       len(list_intersect(list(g.product_id), list(s.product_id))) AS shared_picks,
       min(pick_rank) FILTER (g.product_id <> s.product_id) AS first_difference
FROM greedy_range_choice g JOIN seed_only_range_choice s USING (store_id, div_group, pick_rank)
GROUP BY ALL
