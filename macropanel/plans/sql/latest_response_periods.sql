-- uses: current_items
SELECT wb_code, indicator, item_no, period, year FROM current_items
