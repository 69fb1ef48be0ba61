-- uses: weekly_units_sold weekly_sku_fact scoped_skus
SELECT store_id, fiscal_week, count(*) AS sold_skus, count(*) FILTER (in_fact IS NULL) AS missed_skus,
       coalesce(sum(sold_units) FILTER (in_fact IS NULL), 0)::BIGINT AS missed_units
FROM weekly_units_sold
SEMI JOIN scoped_skus USING (sku_id)
LEFT JOIN (SELECT DISTINCT store_id, fiscal_week, sku_id, true AS in_fact FROM weekly_sku_fact)
    USING (store_id, fiscal_week, sku_id)
WHERE fiscal_week IN (SELECT fiscal_week FROM weekly_stock
                      WHERE week_end BETWEEN DATE '2017-02-05' AND DATE '2018-02-03')
GROUP BY ALL
HAVING missed_skus > 0
