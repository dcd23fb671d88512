-- uses: finite_facts, name_keys, yearly_rates
WITH merged AS (
  SELECT k.country_key, f.country_key AS source_key, f.* EXCLUDE (country_key), t.year
  FROM finite_facts f
  JOIN dim_time t ON t.time_key = f.time_key
  JOIN dim_countries d ON d.country_key = f.country_key
  JOIN name_keys k ON k.country_name = d.country_name
  QUALIFY f.country_key = min(f.country_key) OVER (PARTITION BY k.country_key, f.time_key)
), offered AS (
  SELECT merged.*,
         CASE WHEN year BETWEEN 2020 AND 2026 AND (fx_rate IS NULL OR fx_rate <= 0 OR fx_rate = 1)
              THEN mean_rate END AS restored
  FROM merged JOIN dim_countries USING (country_key)
  LEFT JOIN yearly_rates USING (currency_code, year)
)
SELECT country_key, time_key, source_key, coalesce(restored, fx_rate) AS fx_rate, gdp_growth_pct,
       inflation_rate_pct, restored IS NOT NULL AS rate_from_feed
FROM offered
