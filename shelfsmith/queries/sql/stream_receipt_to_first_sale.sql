WITH deliveries AS (
    SELECT store_id, sku_id, receipt_date, sum(units)::BIGINT AS received_units
    FROM (SELECT DISTINCT store_id, sku_id, receipt_date, units, cost_amt FROM daily_receipts WHERE units > 0)
    GROUP BY ALL
), served AS (
    SELECT *, (SELECT min(tran_date) FROM pos_lines l
               WHERE l.store_id = d.store_id AND l.sku_id = d.sku_id AND tran_date >= receipt_date
                 AND chain_code = 'S' AND tran_type = 'S' AND units > 0) AS first_sale_date
    FROM deliveries d
)
SELECT *, (first_sale_date - receipt_date)::INT AS days_to_sale
FROM served
