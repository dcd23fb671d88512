WITH attempts AS (
  SELECT 'indicator' AS feed, wb_code AS series_code, indicator_code, response_id, fetched_at,
         status IS DISTINCT FROM 200 AS failed
  FROM indicator_responses
  UNION
  SELECT 'fx', currency_code, NULL, response_id, fetched_at, status IS DISTINCT FROM 200
  FROM fx_responses
), numbered AS (
  SELECT *, row_number() OVER series AS place, lead(fetched_at) OVER series AS next_at FROM attempts
  WINDOW series AS (PARTITION BY feed, series_code, indicator_code ORDER BY fetched_at, response_id)
), failures AS (
  SELECT *,
         place - row_number() OVER (PARTITION BY feed, series_code, indicator_code ORDER BY place)
           AS run
  FROM numbered WHERE failed
)
SELECT feed, arg_min(response_id, place) AS first_response_id, series_code, indicator_code,
       min(fetched_at) AS started_at, max(fetched_at) AS last_failed_at, count(*) AS n_failures,
       last(next_at ORDER BY place) AS recovered_at
FROM failures GROUP BY feed, series_code, indicator_code, run
