WITH sold AS (
    SELECT store_id, product_id, bu_no, p.div_no, sum(units)::BIGINT AS units
    FROM pos_lines l JOIN products p USING (product_id)
    WHERE chain_code = 'S' AND tran_type = 'S' AND sold_status IN ('R', 'P') AND l.div_no NOT IN (0, 79)
      AND store_id <> 9300 AND ringing_store_id <> 9300 AND bu_no BETWEEN 101 AND 105
      AND tran_date > DATE '2017-04-30' AND tran_date < DATE '2017-12-31'
    GROUP BY ALL
)
SELECT *, if(div_no IS NULL, NULL, sum(units) OVER (PARTITION BY store_id, bu_no, div_no))::BIGINT AS div_units
FROM sold
WHERE units > 0
