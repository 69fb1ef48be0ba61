-- uses: optimize_store_ranges
WITH dropped AS (
    SELECT store_id, product_id, div_group FROM optimize_store_ranges WHERE decision = 'Current'
), taken AS (
    SELECT store_id, product_id, ticket_id, member_id, coalesce(margin_amt, 0) AS margin,
           if(p.div_no IN (41, 43), '41_43', p.div_no::TEXT) AS own_group, div_group IS NULL AS stays
    FROM pos_lines l JOIN products p USING (product_id) LEFT JOIN dropped USING (store_id, product_id)
    WHERE chain_code = 'S' AND tran_type = 'S' AND sold_status IN ('R', 'P') AND l.div_no NOT IN (0, 79)
      AND store_id <> 9300 AND ringing_store_id <> 9300 AND bu_no BETWEEN 101 AND 105 AND units > 0
      AND tran_date > DATE '2017-04-30' AND tran_date < DATE '2017-12-31'
), marked AS (
    SELECT *, NOT bool_or(stays) OVER (PARTITION BY store_id, member_id, own_group) AS stranded,
           round(sum(if(stays, margin, 0)) OVER ticket, 2)
               / count(DISTINCT if(stays, NULL, product_id)) OVER ticket
               / count(*) OVER (PARTITION BY store_id, ticket_id, product_id) AS share
    FROM taken
    WINDOW ticket AS (PARTITION BY store_id, ticket_id)
)
SELECT store_id, product_id, div_group, count(DISTINCT member_id) AS buyers,
       count(DISTINCT member_id) FILTER (stranded) AS stranded_buyers, count(DISTINCT ticket_id) AS tickets,
       round(coalesce(sum(margin), 0), 2) AS own_margin,
       if(abs(sum(share)) >= 1e-6, sum(share), 0) AS linked_margin
FROM dropped LEFT JOIN marked USING (store_id, product_id)
GROUP BY ALL
