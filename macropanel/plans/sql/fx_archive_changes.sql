-- uses: fx_json_scan
WITH usable AS (
  SELECT *, lag(response_id) OVER (
    PARTITION BY currency_code ORDER BY fetched_at, response_id
  ) AS earlier
  FROM (SELECT DISTINCT response_id, currency_code, fetched_at FROM fx_responses)
  WHERE response_id IN (SELECT response_id FROM fx_json_scan)
), quotes_now AS (
  SELECT response_id, obs_date, fx_rate AS new_rate FROM fx_json_scan
), quotes_before AS (
  SELECT usable.response_id, obs_date, new_rate AS old_rate
  FROM usable JOIN quotes_now ON quotes_now.response_id = earlier
)
SELECT response_id, obs_date, currency_code, fetched_at,
       CASE WHEN old_rate IS NULL THEN 'added' WHEN new_rate IS NULL THEN 'removed'
            ELSE 'changed' END AS action,
       old_rate, new_rate
FROM quotes_now FULL JOIN quotes_before USING (response_id, obs_date)
JOIN usable USING (response_id)
WHERE old_rate IS DISTINCT FROM new_rate
