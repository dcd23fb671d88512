WITH keyed(table_name, parts, whole_row) AS (
  SELECT 'registry', [country_name], to_json(t) FROM registry t
  UNION ALL
  SELECT 'dim_countries', [country_name], to_json(t) FROM dim_countries t
  UNION ALL
  SELECT 'fact_macro_indicators', [country_key::VARCHAR, time_key::VARCHAR], to_json(t)
  FROM fact_macro_indicators t
  UNION ALL
  SELECT 'staged_panel', [country_name, year::VARCHAR, staged_at::DATE::VARCHAR], to_json(t)
  FROM staged_panel t
  UNION ALL
  SELECT 'fx_responses', [currency_code, fetched_at::DATE::VARCHAR], to_json(t) FROM fx_responses t
  UNION ALL
  SELECT 'fx_daily', [currency_code, obs_date], to_json(t) FROM fx_daily t
  UNION ALL
  SELECT 'indicator_obs', [wb_code, indicator, year::VARCHAR], to_json(t) FROM indicator_obs t
)
SELECT table_name, parts[1] AS key_1, parts[2] AS key_2, parts[3] AS key_3, count(*) AS n_rows,
       count(DISTINCT whole_row) AS n_distinct_rows, list_count(parts) < len(parts) AS has_null
FROM keyed GROUP BY table_name, parts HAVING n_rows > 1 OR has_null
