-- uses: stock_by_status product_seasons
WITH judged AS (
    SELECT store_id, fiscal_week, on_hand,
           if(season <> 'special', if(fiscal_week // 100 <= season_year, 'current', 'aged'), 'special') AS status
    FROM stock_by_status LEFT JOIN product_seasons USING (product_id) WHERE on_hand > 0
)
SELECT store_id, fiscal_week, sum(if(status = 'current', on_hand, 0))::BIGINT AS current_units,
       sum(if(status = 'aged', on_hand, 0))::BIGINT AS aged_units,
       sum(if(status = 'special', on_hand, 0))::BIGINT AS special_units, aged_units / sum(on_hand) AS aged_share
FROM judged
GROUP BY store_id, fiscal_week
