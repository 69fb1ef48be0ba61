-- uses: tag_member_purchases range_dictionary extend_range_dictionary
WITH renumbered AS (
    SELECT div_no, d.prefix || '_' || d.range_no AS tag, e.prefix || '_' || e.range_no AS lasting_tag
    FROM range_dictionary d
    JOIN extend_range_dictionary e USING (level, div_no, product_type, level_key, season, season_status, fingerprint)
)
SELECT p.* REPLACE (c.lasting_tag AS class_tag, a.lasting_tag AS attr_tag, t.lasting_tag AS type_tag,
                    l.lasting_tag AS line_tag),
       if(fiscal_week <= 201726, 1, 2) AS run_no
FROM tag_member_purchases p
JOIN renumbered c ON (c.div_no, c.tag) = (p.div_no, p.class_tag)
JOIN renumbered a ON (a.div_no, a.tag) = (p.div_no, p.attr_tag)
JOIN renumbered t ON (t.div_no, t.tag) = (p.div_no, p.type_tag)
JOIN renumbered l ON (l.div_no, l.tag) = (p.div_no, p.line_tag)
