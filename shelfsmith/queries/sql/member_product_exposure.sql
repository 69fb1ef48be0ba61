-- uses: tag_member_purchases carried_products
WITH occasions AS (
    SELECT member_id, store_id, fiscal_week, div_no, product_type, season, season_status,
           list(product_id) FILTER (units > 0) AS bought
    FROM tag_member_purchases WHERE store_id <> 9300 GROUP BY ALL
), offers AS (
    SELECT DISTINCT store_id, fiscal_week, div_no, product_type, season, season_status, product_id
    FROM carried_products WHERE product_label IS NOT NULL
)
SELECT member_id, product_id, count(*) AS times_offered,
       count(*) FILTER (list_contains(bought, product_id)) AS times_bought
FROM occasions NATURAL JOIN offers
GROUP BY ALL
