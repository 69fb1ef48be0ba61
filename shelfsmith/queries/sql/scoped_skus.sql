SELECT DISTINCT sku_id, business_no, div_no, line_no, subline_no, class_no, group_no
FROM sku_hier
WHERE group_no = 803 AND chain_code = 'S'
  AND EXISTS (SELECT 1 FROM sku_hier h JOIN products p USING (div_no)
              WHERE h.group_no = 803 AND regexp_matches(p.bu_name, 'APPAREL|TOOL|HOME'))
