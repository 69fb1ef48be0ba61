-- uses: weekly_sku_fact
SELECT * EXCLUDE (product_id, item_no, list_price, class_path, line_path) FROM weekly_sku_fact
