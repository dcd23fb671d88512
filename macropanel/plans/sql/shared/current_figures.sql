-- uses: releases_with_values
SELECT wb_code, year,
       last(value ORDER BY published_at, obs_id) FILTER (indicator = 'gdp') AS gdp,
       last(value ORDER BY published_at, obs_id) FILTER (indicator = 'inflation') AS inflation,
       last(value ORDER BY published_at, obs_id) FILTER (indicator = 'gdp_local') AS gdp_local
FROM releases_with_values GROUP BY ALL
