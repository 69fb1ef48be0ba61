WITH gaps AS (
    SELECT member_id, tran_date, store_id, units, net_amt,
           (tran_date - lag(tran_date) OVER (PARTITION BY member_id ORDER BY tran_date))::INT AS gap
    FROM pos_lines
    WHERE chain_code = 'S' AND tran_type = 'S' AND units > 0 AND member_id IS NOT NULL
), numbered AS (
    SELECT *, 1 + sum(if(gap > 28, 1, 0)) OVER (PARTITION BY member_id ORDER BY tran_date)::INT AS spell_no
    FROM gaps
)
SELECT member_id, spell_no, min(tran_date) AS first_date, max(tran_date) AS last_date,
       max(gap) FILTER (gap > 28) AS days_away, count(DISTINCT tran_date) AS trips,
       count(DISTINCT store_id) AS store_count, sum(units)::BIGINT AS units,
       round(coalesce(sum(net_amt), 0), 2) AS net_amt
FROM numbered
GROUP BY ALL
