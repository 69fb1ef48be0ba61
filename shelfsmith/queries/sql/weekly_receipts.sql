-- uses: scoped_skus
SELECT s.* EXCLUDE (group_no), store_id, fiscal_year * 100 + week_no AS fiscal_week, group_no,
       sum(units)::BIGINT AS received_units, round(sum(cost_amt), 2) AS received_cost
FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM daily_receipts) r
JOIN fiscal_calendar ON cal_date = receipt_date
JOIN scoped_skus s ON s.sku_id = r.sku_id
WHERE receipt_date BETWEEN DATE '2017-01-29' AND DATE '2018-01-27'
GROUP BY ALL
