WITH used_keys AS (
  SELECT time_key FROM dim_time UNION SELECT time_key FROM fact_macro_indicators
)
SELECT * FROM dim_time
UNION ALL
SELECT (SELECT coalesce(max(time_key), 199) FROM used_keys) + row_number() OVER (ORDER BY year),
       year
FROM (SELECT year FROM staged_panel WHERE year IS NOT NULL EXCEPT SELECT year FROM dim_time)
