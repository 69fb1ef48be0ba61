-- uses: retail_sales
-- The retail sales of fall and winter apparel during the season.
SELECT l.*, list_price
FROM retail_sales l JOIN products USING (product_id)
WHERE tran_date > DATE '2017-04-30' AND tran_date < DATE '2017-12-31'
  AND bu_no BETWEEN 101 AND 105 AND season_code IN ('H7', 'F7')
