-- uses: retail_sales
WITH observed AS (
    SELECT store_id, product_id, fiscal_week, ln(sum(units)) AS y, ln(sum(units * unit_price) / sum(units)) AS x
    FROM retail_sales WHERE units > 0 AND unit_price > 0 AND fiscal_week IS NOT NULL GROUP BY ALL
), centred AS (
    SELECT product_id, x - avg(x) OVER w AS dx, y - avg(y) OVER w AS dy
    FROM observed WINDOW w AS (PARTITION BY store_id, product_id)
)
SELECT bu_no, div_no, line_no, class_no, count(*) AS observations,
       CASE WHEN sum(dx * dx) < 1e-9 THEN NULL
            WHEN abs(sum(dx * dy) / sum(dx * dx)) < 1e-9 THEN 0
            ELSE sum(dx * dy) / sum(dx * dx)
       END AS elasticity
FROM centred JOIN products USING (product_id)
WHERE bu_no BETWEEN 101 AND 105
GROUP BY ALL
