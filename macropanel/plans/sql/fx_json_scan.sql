-- uses: fx_response_gate
SELECT response_id, currency_code, obs_date, year, fx_rate
FROM fx_days
WHERE response_id IN (SELECT response_id FROM fx_response_gate WHERE verdict = 'accepted')
