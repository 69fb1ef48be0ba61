-- Each stock row's units under the status that its codes mean.
SELECT sku_id, floor(sku_id / 1000)::BIGINT AS product_id, store_id, fiscal_week, week_end, units,
       if(stock_type = 'H' AND stock_subtype NOT IN ('R', 'D', 'N'), units, 0) AS on_hand,
       if(stock_type = 'H' AND stock_subtype IN ('D', 'N'), units, 0) AS unsellable,
       if(stock_type = 'I', units, 0) AS in_transit,
       if(stock_type = 'O', units, 0) AS on_order
FROM weekly_stock
