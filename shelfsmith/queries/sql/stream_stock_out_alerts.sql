WITH counts AS (
    SELECT store_id, sku_id, week_end + (6 - dayofweek(week_end))::INT AS count_date,
           sum(if(stock_type = 'H' AND stock_subtype NOT IN ('R', 'D', 'N'), units, 0))::BIGINT AS level
    FROM weekly_stock
    WHERE units IS NOT NULL
    GROUP BY ALL
), openings AS (
    SELECT store_id, sku_id, count_date AS opened_on,
           (SELECT min(count_date) FROM counts later
            WHERE later.store_id = c.store_id AND later.sku_id = c.sku_id
              AND later.count_date > c.count_date AND later.level > 0) AS closed_on,
           lag(level) OVER (PARTITION BY store_id, sku_id ORDER BY count_date) AS level_before
    FROM counts c
    QUALIFY level <= 0 AND level_before > 0
)
SELECT openings.*, count(*) AS empty_counts
FROM openings JOIN counts USING (store_id, sku_id)
WHERE count_date >= opened_on AND (count_date < closed_on OR closed_on IS NULL)
GROUP BY ALL
