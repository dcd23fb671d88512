-- uses: releases_with_values
WITH known AS (
  SELECT wb_code, year, indicator, last(value ORDER BY published_at, obs_id) AS value,
         max(published_at) AS published_at
  FROM releases_with_values
  WHERE published_at < TIMESTAMP '2025-07-01' AND indicator IN (
    'gdp', 'inflation', 'gdp_local', 'unemployment', 'policy_rate', 'current_account'
  )
  GROUP BY ALL
)
SELECT wb_code, year,
       max(value) FILTER (indicator = 'gdp') AS gdp,
       max(value) FILTER (indicator = 'inflation') AS inflation,
       max(value) FILTER (indicator = 'gdp_local') AS gdp_local,
       max(value) FILTER (indicator = 'unemployment') AS unemployment,
       max(value) FILTER (indicator = 'policy_rate') AS policy_rate,
       max(value) FILTER (indicator = 'current_account') AS current_account,
       max(published_at) AS last_published_at
FROM known GROUP BY ALL
