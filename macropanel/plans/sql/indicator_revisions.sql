-- uses: releases_with_values
WITH steps AS (
  SELECT *, value - lag(value) OVER (
           PARTITION BY wb_code, indicator, year ORDER BY published_at, obs_id
         ) AS step
  FROM (SELECT DISTINCT * FROM releases_with_values)
)
SELECT wb_code, indicator, year, count(*) AS n_releases, count(*) FILTER (step <> 0) AS n_revisions,
       first(value ORDER BY published_at, obs_id) AS first_value,
       last(value ORDER BY published_at, obs_id) AS latest_value,
       latest_value - first_value AS net_revision, max(abs(step)) AS largest_step,
       (max(published_at::DATE) FILTER (step <> 0) - min(published_at::DATE))::INTEGER
         AS days_to_settle
FROM steps GROUP BY wb_code, indicator, year HAVING n_revisions > 0
