-- uses: retail_sales
SELECT s.store_id, bu_no, div_no, line_no, class_no, strftime(tran_date, '%Y%U')::INT AS cal_week,
       sum(l.units)::BIGINT AS units, ln(sum(l.units)) AS log_units
FROM retail_sales l
JOIN products USING (product_id)
JOIN (SELECT DISTINCT store_id, similar_store_id FROM similar_stores) s ON s.similar_store_id = l.store_id
WHERE l.units > 0 AND tran_date > DATE '2017-04-01' AND tran_date < DATE '2018-03-31'
  AND bu_no BETWEEN 101 AND 105
GROUP BY ALL
