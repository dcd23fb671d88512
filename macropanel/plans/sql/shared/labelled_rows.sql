-- uses: report_rows
SELECT country_key, country, year,
       coalesce(printf('%.2f', fx_rate), 'N/A') AS rate_label,
       coalesce(printf('%.3f (%.2f%% YoY)', fx_net_change, fx_yoy_volatility_pct), 'N/A')
         AS delta_label,
       CASE WHEN fx_yoy_volatility_pct > 0 THEN 'inverse' ELSE 'normal' END AS movement_flag,
       coalesce(printf('%.2f%%', gdp_growth_pct), 'N/A') AS gdp_label,
       coalesce(printf('%.2f%%', inflation_rate_pct), 'N/A') AS inflation_label
FROM report_rows
