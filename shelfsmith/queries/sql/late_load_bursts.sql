WITH loads AS (
    SELECT store_id, loaded_at::DATE AS day, (day - tran_date > 2)::INT AS late,
           count(*) OVER store AS all_rows, sum(late) OVER store AS all_late
    FROM pos_lines
    WINDOW store AS (PARTITION BY store_id)
), alarming AS (
    SELECT store_id, day - back::INT AS first_day, count(*) AS row_count, sum(late)::BIGINT AS late_count
    FROM loads, range(7) offsets(back)
    GROUP BY store_id, first_day, all_rows, all_late
    HAVING late_count >= 5 AND late_count * all_rows >= 3 * all_late * row_count
), gaps AS (
    SELECT *, first_day - lag(first_day) OVER (PARTITION BY store_id ORDER BY first_day) AS gap FROM alarming
), numbered AS (
    SELECT *, sum(if(gap > 7, 1, 0)) OVER (PARTITION BY store_id ORDER BY first_day) AS burst FROM gaps
)
SELECT store_id, min(n.first_day) AS first_day, max(n.first_day) + 6 AS last_day,
       max(late_count) AS peak_late_count, max(late_count / row_count) AS peak_late_share
FROM numbered n
GROUP BY store_id, burst
