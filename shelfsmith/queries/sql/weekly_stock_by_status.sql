-- uses: scoped_skus stock_by_status
SELECT s.* EXCLUDE (group_no), store_id, fiscal_week, week_end, group_no,
       sum(on_hand)::BIGINT AS on_hand, sum(unsellable)::BIGINT AS unsellable,
       sum(in_transit)::BIGINT AS in_transit, sum(on_order)::BIGINT AS on_order
FROM scoped_skus s JOIN stock_by_status USING (sku_id)
WHERE week_end BETWEEN DATE '2017-02-05' AND DATE '2018-02-03'
GROUP BY ALL
