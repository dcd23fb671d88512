-- uses: finite_facts
SELECT 'unknown_country' AS check_name, count(*) AS n_checked,
       count(*) FILTER (country_key NOT IN (SELECT country_key FROM dim_countries)) AS n_failed
FROM finite_facts
UNION ALL
SELECT 'unknown_time', count(*), count(*) FILTER (time_key NOT IN (SELECT time_key FROM dim_time))
FROM finite_facts
UNION ALL
SELECT 'no_measures', count(*),
       count(*) FILTER (coalesce(fx_rate, gdp_growth_pct, inflation_rate_pct) IS NULL)
FROM finite_facts
UNION ALL
SELECT 'rate_not_positive', count(*), count(*) FILTER (fx_rate <= 0) FROM finite_facts
UNION ALL
SELECT 'stand_in_rate', count(*), count(*) FILTER (fx_rate = 1 AND currency_code <> 'USD')
FROM finite_facts LEFT JOIN dim_countries USING (country_key)
UNION ALL
SELECT 'country_without_facts', count(*),
       count(*) FILTER (country_key NOT IN (SELECT country_key FROM finite_facts))
FROM dim_countries
UNION ALL
SELECT 'shared_name', count(*), count(*) FILTER (holders > 1)
FROM (SELECT count(*) OVER (PARTITION BY country_name) AS holders FROM dim_countries)
UNION ALL
SELECT 'year_without_facts', count(*),
       count(*) FILTER (time_key NOT IN (SELECT time_key FROM finite_facts))
FROM dim_time
