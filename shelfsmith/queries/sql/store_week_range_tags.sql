-- uses: weekly_store_ranges range_dictionary
SELECT r.* EXCLUDE (fingerprint), prefix || '_' || range_no AS range_tag
FROM weekly_store_ranges r NATURAL JOIN range_dictionary
