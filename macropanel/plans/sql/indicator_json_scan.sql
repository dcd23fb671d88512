-- uses: indicator_response_gate
SELECT response_id, item_no, wb_code, indicator_code, indicator, year, value
FROM indicator_items LEFT JOIN indicators USING (indicator_code)
WHERE has_value
  AND response_id IN (SELECT response_id FROM indicator_response_gate WHERE verdict = 'accepted')
