WITH loads AS (
    SELECT * EXCLUDE (loaded_at), loaded_at = min(loaded_at) OVER delivery AS is_first,
           loaded_at = max(loaded_at) OVER delivery AS is_latest
    FROM daily_receipts
    WINDOW delivery AS (PARTITION BY store_id, sku_id, receipt_date)
), earlier AS (
    SELECT * EXCLUDE (is_first, is_latest) FROM loads WHERE is_first AND NOT is_latest
), later AS (
    SELECT * EXCLUDE (is_first, is_latest) FROM loads WHERE is_latest AND NOT is_first
), outcomes AS (
    SELECT *, 'confirmed' AS outcome FROM (FROM earlier INTERSECT ALL FROM later)
    UNION ALL SELECT *, 'withdrawn' FROM (FROM earlier EXCEPT ALL FROM later)
    UNION ALL SELECT *, 'added' FROM (FROM later EXCEPT ALL FROM earlier)
)
SELECT * EXCLUDE (outcome), count(*) FILTER (outcome = 'confirmed') AS confirmed,
       count(*) FILTER (outcome = 'withdrawn') AS withdrawn, count(*) FILTER (outcome = 'added') AS added
FROM outcomes
GROUP BY ALL
