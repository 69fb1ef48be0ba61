-- uses: retail_sales
SELECT div_no, line_no, class_no, fiscal_week, count(DISTINCT member_id) AS buyers,
       count(DISTINCT (member_id, tran_date)) FILTER (member_id IS NOT NULL) AS trips,
       sum(coalesce(units, 0))::BIGINT AS units, round(sum(coalesce(net_amt, 0)), 2) AS net_amt,
       round(sum(coalesce(margin_amt, 0)), 2) AS margin_amt
FROM retail_sales JOIN products USING (product_id)
WHERE fiscal_week > 201700
GROUP BY ALL
