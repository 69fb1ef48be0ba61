-- uses: product_potential_profit class_price_screen
WITH counted AS (
    SELECT *, count(*) FILTER (kind = 'existing') OVER (PARTITION BY store_id, div_group) AS slots
    FROM product_potential_profit
)
SELECT store_id, product_id, div_group, kind, class_key, potential_profit, slots
FROM counted SEMI JOIN class_price_screen USING (store_id, class_key)
WHERE potential_profit > 1e-9
