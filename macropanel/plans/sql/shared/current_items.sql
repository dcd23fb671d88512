-- uses: indicator_response_gate
SELECT * FROM indicator_items JOIN indicators USING (indicator_code)
WHERE has_value AND response_id IN (
  SELECT response_id FROM indicator_response_gate WHERE verdict = 'accepted' AND is_latest
)
