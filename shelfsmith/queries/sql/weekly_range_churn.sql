-- uses: carried_products
WITH weeks AS (
    SELECT store_id, fiscal_week, list(DISTINCT product_id) AS ids FROM carried_products GROUP BY ALL
), steps AS (
    SELECT *, lag(fiscal_week) OVER w AS previous_week, coalesce(lag(ids) OVER w, []) AS previous_ids
    FROM weeks WINDOW w AS (PARTITION BY store_id ORDER BY fiscal_week)
)
SELECT store_id, fiscal_week, previous_week, len(ids) AS carried,
       len(ids) - len(list_intersect(ids, previous_ids)) AS added,
       len(previous_ids) - len(list_intersect(ids, previous_ids)) AS dropped
FROM steps
