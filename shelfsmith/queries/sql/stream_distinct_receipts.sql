SELECT DISTINCT r.* EXCLUDE (loaded_at), fiscal_year * 100 + week_no AS fiscal_week
FROM daily_receipts r LEFT JOIN fiscal_calendar ON cal_date = receipt_date
