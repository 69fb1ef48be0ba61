-- uses: optimize_store_ranges
WITH counted AS (
    SELECT product_id, div_group, count(*) FILTER (decision = 'Optim') AS stores_adding,
           count(*) FILTER (decision = 'Both') AS stores_keeping,
           count(*) FILTER (decision = 'Current') AS stores_dropping,
           coalesce(sum(expected_units) FILTER (decision = 'Optim'), 0) AS added_units
    FROM optimize_store_ranges WHERE decision IN ('Optim', 'Both', 'Current') GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY div_group ORDER BY stores_adding DESC, stores_dropping, product_id)
              AS rollout_rank
FROM counted
