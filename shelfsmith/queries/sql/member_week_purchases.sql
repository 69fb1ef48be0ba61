-- uses: retail_sales product_seasons weekly_stock_by_status
SELECT member_id, fiscal_week, store_id, ringing_store_id, sold_status, sku_id, product_id,
       div_no, line_no, class_no, p.season_code, season,
       if(season = 'special', 'special', if(fiscal_week // 100 <= season_year, 'current', 'aged'))
           AS season_status,
       div_no || '-' || product_id || '-' || p.season_code AS product_label,
       sum(units)::BIGINT AS units, round(sum(net_amt), 2) AS net_amt, round(sum(gross_amt), 2) AS gross_amt,
       round(sum(margin_amt), 2) AS margin_amt, round(sum(earn_amt), 2) AS earn_amt,
       round(sum(burn_amt), 2) AS burn_amt
FROM retail_sales JOIN products p USING (product_id) JOIN product_seasons USING (product_id)
WHERE member_id IS NOT NULL AND tran_date > DATE '2017-01-01' AND fiscal_week > 201700
  AND div_no IN (SELECT div_no FROM weekly_stock_by_status)
GROUP BY ALL
