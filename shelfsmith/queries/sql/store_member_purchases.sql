-- uses: season_sales
SELECT store_id, product_id, sum(l.units)::BIGINT AS units
FROM season_sales l
WHERE member_id IS NOT NULL AND store_id <> 9300 AND ringing_store_id <> 9300
GROUP BY ALL
HAVING sum(l.units) > 0
