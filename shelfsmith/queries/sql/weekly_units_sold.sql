-- uses: stream_weekly_units_sold
SELECT * EXCLUDE (line_count) FROM stream_weekly_units_sold
