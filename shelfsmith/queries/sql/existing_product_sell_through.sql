-- uses: season_sales product_week_stock
WITH latest AS (
    SELECT store_id, product_id, on_hand FROM product_week_stock
    QUALIFY fiscal_week = max(fiscal_week) OVER (PARTITION BY store_id, product_id)
), totals AS (
    SELECT store_id, product_id, list_price, sum(units)::BIGINT AS units, avg(on_hand) AS on_hand,
           sum(units * unit_price) AS revenue
    FROM season_sales LEFT JOIN latest USING (store_id, product_id)
    WHERE sold_status IN ('R', 'P') AND store_id <> 9300 AND ringing_store_id <> 9300 AND list_price > 0
    GROUP BY ALL
)
SELECT store_id, product_id, units, on_hand, units / (units + on_hand) AS sell_through,
       revenue / units AS paid_price, paid_price / list_price AS price_share
FROM totals
WHERE units > 0
