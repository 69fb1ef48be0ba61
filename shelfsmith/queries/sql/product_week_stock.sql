-- uses: stock_by_status
SELECT store_id, product_id, fiscal_week, week_end,
       sum(on_hand)::BIGINT AS on_hand, sum(unsellable)::BIGINT AS unsellable,
       sum(in_transit)::BIGINT AS in_transit, sum(on_order)::BIGINT AS on_order
FROM stock_by_status
WHERE units > 0 AND year(week_end) = 2017
GROUP BY ALL
