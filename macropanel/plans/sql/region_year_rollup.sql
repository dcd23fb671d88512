-- uses: report_rows
SELECT ['region_year', 'region', 'year', 'all'][grouping(region, year) + 1] AS level, region, year,
       count(*) AS n_rows, count(DISTINCT country_key) AS n_countries,
       count(*) FILTER (fx_yoy_volatility_pct > 0) AS n_weakened,
       median(fx_yoy_volatility_pct) AS median_yoy_pct,
       avg(gdp_growth_pct) AS mean_gdp_pct, avg(inflation_rate_pct) AS mean_inflation_pct
FROM report_rows GROUP BY CUBE (region, year) HAVING count(*) > 0
