-- uses: star
WITH grid AS (
  SELECT country_key, unnest((SELECT list(year) FROM dim_time)) AS year FROM dim_countries
), known AS (
  SELECT country_key, year, fx_rate FROM star WHERE fx_rate > 0
)
SELECT g.country_key, g.year,
       CASE WHEN a.year = b.year THEN a.fx_rate
            ELSE a.fx_rate + (b.fx_rate - a.fx_rate) * (g.year - a.year) / (b.year - a.year)
       END AS fx_rate,
       CASE WHEN a.year = b.year THEN 'stored'
            WHEN a.year < b.year THEN 'interpolated'
            ELSE 'missing' END AS method
FROM grid g
ASOF LEFT JOIN known a ON g.country_key = a.country_key AND g.year >= a.year
ASOF LEFT JOIN known b ON g.country_key = b.country_key AND g.year <= b.year
