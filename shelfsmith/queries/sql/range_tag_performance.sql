-- uses: store_week_range_tags tag_member_purchases
WITH stood AS (
    SELECT range_tag, count(*) AS store_weeks, count(DISTINCT store_id) AS store_count
    FROM store_week_range_tags WHERE level = 'prd' GROUP BY ALL
)
SELECT stood.*, count(DISTINCT member_id) AS buyers, coalesce(sum(p.units), 0)::BIGINT AS units,
       round(coalesce(sum(net_amt), 0), 2) AS net_amt,
       coalesce(sum(p.units), 0) / store_weeks AS units_per_store_week
FROM stood LEFT JOIN tag_member_purchases p ON type_tag = range_tag
GROUP BY range_tag, store_weeks, store_count
