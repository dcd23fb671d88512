-- uses: panel_align, name_keys
WITH incoming AS (
  SELECT country_key, time_key, fx_rate, gdp, inflation
  FROM panel_align JOIN name_keys USING (country_name) JOIN dim_time USING (year)
  QUALIFY ordinal = max(ordinal) OVER (PARTITION BY country_key, time_key)
)
SELECT * FROM fact_macro_indicators ANTI JOIN incoming USING (country_key, time_key)
UNION ALL
SELECT * FROM incoming
