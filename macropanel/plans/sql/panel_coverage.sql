-- uses: star
WITH covered AS (
  SELECT country_key, measure, year,
         coalesce(year - lag(year) OVER (PARTITION BY country_key, measure ORDER BY year) - 1, 0)
           AS gap
  FROM star UNPIVOT (figure FOR measure IN (fx_rate, gdp_growth_pct, inflation_rate_pct))
), wanted AS (
  SELECT country_key, unnest(['fx_rate', 'gdp_growth_pct', 'inflation_rate_pct']) AS measure
  FROM dim_countries
)
SELECT country_key, measure, count(year)::INTEGER AS n_years, min(year) AS first_year,
       max(year) AS last_year, sum(sign(gap))::INTEGER AS n_gaps, max(gap) AS longest_gap
FROM wanted LEFT JOIN covered USING (country_key, measure) GROUP BY ALL
