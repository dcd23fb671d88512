-- uses: fx_response_gate, indicator_response_gate
SELECT 'indicator' AS feed, wb_code AS series_code, indicator_code, response_id
FROM indicator_response_gate WHERE verdict = 'accepted' AND is_latest
UNION ALL
SELECT 'fx', currency_code, NULL, response_id
FROM fx_response_gate WHERE verdict = 'accepted' AND is_latest
