-- uses: current_items
SELECT wb_code, indicator, year, arg_max(value, item_no) AS value FROM current_items GROUP BY ALL
