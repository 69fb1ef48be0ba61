-- uses: compared_products
WITH filled AS (
    SELECT * REPLACE (coalesce(sell_through, avg(sell_through) OVER run) AS sell_through),
           coalesce(paid_price, list_price * avg(price_share) OVER run) AS price
    FROM compared_products
    WHERE kind IN ('existing', 'new')
    WINDOW run AS (PARTITION BY store_id, div_group)
)
SELECT store_id, product_id, div_group, kind,
       bu_no || '_' || div_no || '_' || line_no || '_' || class_no AS class_key, price, sell_through,
       units * (exp(2 * sell_through) - 1) AS potential_units,
       potential_units * (price - unit_cost) AS potential_profit
FROM filled
