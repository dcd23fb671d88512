-- uses: yearly_changes
WITH weakening AS (
  SELECT *, year - row_number() OVER (PARTITION BY country_key ORDER BY year) AS spell
  FROM yearly_changes WHERE change > 0
)
SELECT country_key, min(year) AS first_year, max(year) AS last_year, count(*)::INTEGER AS n_years,
       (arg_max(fx_rate, year) - arg_min(earlier_rate, year)) / arg_min(earlier_rate, year) * 100
         AS total_change_pct,
       avg(inflation_rate_pct) AS mean_inflation_pct
FROM weakening GROUP BY country_key, spell HAVING count(*) >= 3
