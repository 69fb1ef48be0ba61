-- uses: retail_sales
WITH levels(level, depth) AS (
    VALUES ('chain', 0), ('bu', 1), ('div', 2), ('line', 3), ('class', 4), ('product', 5)
), sums AS (
    SELECT level, if(depth > 0, bu_no, NULL) AS bu_no, if(depth > 1, p.div_no, NULL) AS div_no,
           if(depth > 2, line_no, NULL) AS line_no, if(depth > 3, class_no, NULL) AS class_no,
           if(depth > 4, product_id, NULL) AS product_id,
           count(*) AS line_count, round(sum(l.gross_amt), 2) AS gross_amt,
           round(sum(l.gross_amt - net_amt), 2) AS loss_amt,
           round(sum(if(sold_status = 'P', l.gross_amt - net_amt, 0)), 2) AS promo_loss,
           round(sum(if(sold_status = 'C', l.gross_amt - net_amt, 0)), 2) AS clearance_loss
    FROM retail_sales l LEFT JOIN products p USING (product_id), levels
    WHERE l.gross_amt IS NOT NULL AND net_amt IS NOT NULL
    GROUP BY ALL
)
SELECT *, loss_amt / nullif(gross_amt, 0) AS loss_share
FROM sums
