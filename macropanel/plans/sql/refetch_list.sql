-- uses: fx_response_gate, indicator_response_gate
WITH needed AS (
  SELECT 'indicator' AS feed, wb_code AS series_code,
         unnest((SELECT list(indicator_code)
           FROM indicators WHERE indicator IN ('gdp', 'inflation')))
           AS indicator_code
  FROM registry
  UNION ALL
  SELECT 'fx', currency_code, NULL FROM registry ANTI JOIN fx_overrides USING (currency_code)
  WHERE currency_code <> 'USD'
), answered AS (
  SELECT 'indicator' AS feed, wb_code AS series_code, indicator_code, verdict, status, fetched_at
  FROM indicator_response_gate NATURAL JOIN indicator_documents WHERE is_latest
  UNION ALL
  SELECT 'fx', currency_code, NULL, verdict, status, fetched_at
  FROM fx_response_gate NATURAL JOIN fx_documents WHERE is_latest
)
SELECT n.*, coalesce(verdict, 'no_response') AS cause, status AS last_status,
       fetched_at AS last_fetched_at, count(*) AS n_countries
FROM needed n LEFT JOIN answered a
  ON n.feed = a.feed AND n.series_code = a.series_code
  AND n.indicator_code IS NOT DISTINCT FROM a.indicator_code
WHERE verdict IS DISTINCT FROM 'accepted' GROUP BY ALL
