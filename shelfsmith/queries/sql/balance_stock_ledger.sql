WITH counts AS (
    SELECT store_id, sku_id, week_end + (6 - dayofweek(week_end))::INT AS count_date,
           sum(units)::BIGINT AS closing
    FROM weekly_stock
    WHERE stock_type = 'H' AND units IS NOT NULL
    GROUP BY ALL
), spans AS (
    SELECT *, lag(count_date) OVER sku AS previous_date, lag(closing) OVER sku AS opening
    FROM counts
    WINDOW sku AS (PARTITION BY store_id, sku_id ORDER BY count_date)
    QUALIFY previous_date IS NOT NULL
), receipts AS (
    SELECT DISTINCT store_id, sku_id, receipt_date, units, cost_amt FROM daily_receipts
), moved AS (
    SELECT store_id, sku_id, count_date, previous_date, opening,
           (SELECT coalesce(sum(units), 0) FROM receipts r
            WHERE r.store_id = s.store_id AND r.sku_id = s.sku_id
              AND receipt_date > previous_date AND receipt_date <= count_date)::BIGINT AS received,
           (SELECT coalesce(sum(units), 0) FROM pos_lines l
            WHERE l.store_id = s.store_id AND l.sku_id = s.sku_id
              AND tran_date > previous_date AND tran_date <= count_date)::BIGINT AS sold,
           closing
    FROM spans s
)
SELECT moved.*, closing - opening - received + sold AS unexplained,
       unexplained * unit_cost AS unexplained_cost
FROM moved LEFT JOIN products ON product_id = floor(sku_id / 1000)
