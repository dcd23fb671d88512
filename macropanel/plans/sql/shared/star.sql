-- uses: finite_facts
SELECT country_key, country_name AS country, currency_code, region, year, fx_rate, gdp_growth_pct,
       inflation_rate_pct
FROM finite_facts JOIN dim_countries USING (country_key) JOIN dim_time USING (time_key)
