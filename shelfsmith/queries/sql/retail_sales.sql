-- The main chain's merchandise sales in retail formats.
SELECT * EXCLUDE (div_no)
FROM pos_lines
WHERE chain_code = 'S' AND tran_type = 'S' AND format_code IN ('A', 'B', 'C', 'D', 'M')
  AND div_no NOT IN (0, 79)
