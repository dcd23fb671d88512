-- uses: fx_json_scan
WITH last_good AS (
  SELECT last(response_id ORDER BY fetched_at, response_id) AS response_id
  FROM fx_documents JOIN fx_response_gate USING (response_id, currency_code)
  WHERE verdict = 'accepted' GROUP BY currency_code
), known AS (
  SELECT currency_code, year, if(isfinite(fx_rate) OR isinf(fx_rate), fx_rate, NULL) AS fx_rate,
         'override' AS fx_source
  FROM fx_overrides
  UNION ALL
  SELECT currency_code, year, avg(fx_rate), 'feed'
  FROM fx_json_scan JOIN last_good USING (response_id) ANTI JOIN fx_overrides USING (currency_code)
  GROUP BY currency_code, year
)
SELECT * FROM known SEMI JOIN registry USING (currency_code)
UNION ALL
SELECT currency_code, unnest(range(2020, 2027))::INTEGER, 1, 'fallback'
FROM (SELECT DISTINCT currency_code FROM registry) ANTI JOIN known USING (currency_code)
