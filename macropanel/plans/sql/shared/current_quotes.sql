-- uses: fx_json_scan
SELECT * FROM fx_json_scan
WHERE response_id IN (SELECT response_id FROM fx_response_gate WHERE is_latest)
