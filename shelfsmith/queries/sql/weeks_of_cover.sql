WITH counts AS (
    SELECT store_id, floor(sku_id / 1000)::BIGINT AS product_id,
           week_end + (6 - dayofweek(week_end))::INT AS count_date,
           sum(if(stock_type = 'H' AND stock_subtype NOT IN ('R', 'D', 'N'), units, 0))::BIGINT AS on_hand,
           sum(if(stock_type IN ('I', 'O'), units, 0))::BIGINT AS inbound
    FROM weekly_stock
    WHERE units IS NOT NULL
    GROUP BY ALL
), rates AS (
    SELECT *, (SELECT coalesce(sum(units), 0) FROM pos_lines l
               WHERE l.store_id = c.store_id AND l.product_id = c.product_id
                 AND chain_code = 'S' AND tran_type = 'S' AND units > 0
                 AND tran_date BETWEEN count_date - 27 AND count_date)::BIGINT AS sold_units
    FROM counts c
)
SELECT *, 4 * greatest(on_hand, 0) / nullif(sold_units, 0) AS cover_weeks,
       4 * greatest(on_hand + inbound, 0) / nullif(sold_units, 0) AS total_cover_weeks
FROM rates
