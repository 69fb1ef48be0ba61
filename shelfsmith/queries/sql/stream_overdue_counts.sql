WITH arrivals AS (
    SELECT DISTINCT store_id, loaded_at::DATE AS loaded_on,
           least(week_end + (6 - dayofweek(week_end))::INT, loaded_on) AS count_date
    FROM weekly_stock
    WHERE units IS NOT NULL
), calendar AS (
    SELECT unnest(generate_series(min(loaded_on), max(loaded_on), INTERVAL 1 DAY))::DATE AS day,
           max(loaded_on) AS today
    FROM arrivals
), overdue AS (
    SELECT store_id, day, today, max(count_date) AS newest,
           day - (row_number() OVER (PARTITION BY store_id ORDER BY day))::INT AS run
    FROM arrivals JOIN calendar ON loaded_on <= day
    GROUP BY store_id, day, today
    HAVING day - newest > 10
)
SELECT store_id, min(day) AS opened_on, if(max(day) < today, max(day) + 1, NULL) AS closed_on,
       min(newest) AS last_count_date
FROM overdue
GROUP BY store_id, run, today
HAVING opened_on < today
