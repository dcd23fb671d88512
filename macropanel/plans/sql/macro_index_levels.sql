-- uses: star
WITH levels AS (
  SELECT f.country_key, f.year,
         CASE WHEN count(e.gdp_growth_pct) FILTER (e.year > 2020) = f.year - 2020
              THEN 100 * product(if(e.year > 2020, 1 + e.gdp_growth_pct / 100, 1)) END AS gdp_index,
         CASE WHEN count(e.inflation_rate_pct) FILTER (e.year > 2020) = f.year - 2020
              THEN 100 * product(if(e.year > 2020, 1 + e.inflation_rate_pct / 100, 1)) END
                AS price_index,
         max(100 * f.fx_rate / e.fx_rate) FILTER (e.year = 2020 AND e.fx_rate > 0 AND f.fx_rate > 0)
           AS fx_index
  FROM star f JOIN star e ON f.country_key = e.country_key AND e.year BETWEEN 2020 AND f.year
  GROUP BY f.country_key, f.year
)
SELECT *, 100 * fx_index / nullif(price_index, 0) AS real_fx_index FROM levels
