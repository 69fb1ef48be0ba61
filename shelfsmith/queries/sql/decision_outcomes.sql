-- uses: optimize_store_ranges prepared_range_products
-- Decisions beside the sales in later_lines, a view of the till lines from the day of the decisions on.
WITH later AS (
    SELECT store_id AS donor_store_id, product_id, sum(units) AS sold, round(sum(margin_amt), 2) AS earned
    FROM later_lines
    WHERE chain_code = 'S' AND tran_type = 'S' AND sold_status IN ('R', 'P') AND div_no NOT IN (0, 79)
      AND store_id <> 9300 AND ringing_store_id <> 9300
    GROUP BY ALL
), scaled AS (
    SELECT d.*, if(d.kind = 'new', d.scaled_units / d.units, 1) AS scale,
           coalesce(sold, 0) * scale AS later_units, coalesce(earned, 0) * scale AS later_margin
    FROM optimize_store_ranges d
    JOIN prepared_range_products USING (store_id, product_id)
    LEFT JOIN later USING (donor_store_id, product_id)
    WHERE decision IS NOT NULL
)
SELECT store_id, div_group, decision, count(*) AS product_count, count(*) FILTER (later_units <= 0) AS unsold_count,
       coalesce(sum(expected_units), 0) AS expected_units, coalesce(sum(expected_margin), 0) AS expected_margin,
       sum(later_units) AS later_units, sum(later_margin) AS later_margin
FROM scaled
GROUP BY ALL
