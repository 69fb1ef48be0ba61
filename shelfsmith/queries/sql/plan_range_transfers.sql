-- uses: optimize_store_ranges existing_product_sell_through
WITH amounts AS (
    SELECT store_id, product_id, decision,
           if(decision = 'Current', floor(on_hand), ceil(expected_units - 1e-9))::BIGINT AS amount
    FROM optimize_store_ranges LEFT JOIN existing_product_sell_through USING (store_id, product_id)
    WHERE decision IN ('Current', 'Optim')
), single_units AS (
    SELECT *, row_number() OVER (PARTITION BY product_id, decision ORDER BY amount DESC, store_id) AS nth
    FROM (SELECT *, unnest(range(amount)) FROM amounts)
)
SELECT product_id, given.store_id AS from_store_id, needed.store_id AS to_store_id,
       CASE WHEN given.store_id IS NULL THEN 'order' WHEN needed.store_id IS NULL THEN 'clear' ELSE 'transfer'
       END AS action,
       count(*) AS units
FROM (FROM single_units WHERE decision = 'Current') given
FULL JOIN (FROM single_units WHERE decision = 'Optim') needed USING (product_id, nth)
GROUP BY ALL
