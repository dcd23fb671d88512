-- uses: incoming_facts
WITH paired AS (
  SELECT country_key, time_key, row_id, f.country_key IS NULL AS is_new,
         [if(isfinite(f.fx_rate) OR isinf(f.fx_rate), f.fx_rate, NULL),
          if(isfinite(gdp_growth_pct) OR isinf(gdp_growth_pct), gdp_growth_pct, NULL),
          if(isfinite(inflation_rate_pct) OR isinf(inflation_rate_pct), inflation_rate_pct, NULL)]
            AS stored,
         [i.fx_rate, gdp, inflation] AS staged
  FROM incoming_facts i LEFT JOIN fact_macro_indicators f USING (country_key, time_key)
), counted AS (
  SELECT *,
         len([n FOR n IN [1, 2, 3] IF stored[n] IS DISTINCT FROM staged[n]])::INTEGER AS n_changed,
         len([n FOR n IN [1, 2, 3] IF stored[n] IS NOT NULL AND staged[n] IS NULL])::INTEGER
           AS n_erased
  FROM paired
)
SELECT country_key, time_key, row_id,
       CASE WHEN is_new THEN 'insert' WHEN n_changed > 0
         THEN 'update' ELSE 'unchanged' END AS action,
       n_changed, n_erased, stored[1] AS old_fx_rate, staged[1] AS new_fx_rate
FROM counted
