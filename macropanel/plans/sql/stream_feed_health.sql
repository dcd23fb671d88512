WITH responses AS (
  SELECT 'fx' AS feed, response_id, fetched_at, status, strlen(body) AS bytes FROM fx_responses
  UNION
  SELECT 'indicator', response_id, fetched_at, status, strlen(body) FROM indicator_responses
)
SELECT feed, fetched_at::DATE AS fetch_date, count(*) AS n_responses,
       count(*) FILTER (status = 200) AS n_ok, count(*) FILTER (status IS NULL) AS n_timeouts,
       count(*) FILTER (status <> 200) AS n_errors, coalesce(sum(bytes), 0)::BIGINT AS body_bytes
FROM responses GROUP BY ALL
