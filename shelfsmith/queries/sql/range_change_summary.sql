-- uses: optimize_store_ranges
SELECT store_id, div_group, count(*) FILTER (decision = 'Both') AS kept,
       count(*) FILTER (decision = 'Optim') AS added, count(*) FILTER (decision = 'Current') AS dropped,
       coalesce(sum(expected_revenue) FILTER (decision IN ('Both', 'Current')), 0) AS current_revenue,
       coalesce(sum(expected_revenue) FILTER (decision IN ('Both', 'Optim')), 0) AS proposed_revenue,
       coalesce(sum(expected_margin) FILTER (decision IN ('Both', 'Current')), 0) AS current_margin,
       coalesce(sum(expected_margin) FILTER (decision IN ('Both', 'Optim')), 0) AS proposed_margin
FROM optimize_store_ranges
GROUP BY ALL
