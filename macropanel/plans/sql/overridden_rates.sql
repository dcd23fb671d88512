-- uses: current_quotes
SELECT currency_code, year, if(isfinite(fx_rate) OR isinf(fx_rate), fx_rate, NULL) AS fx_rate,
       'override' AS fx_source
FROM fx_overrides
UNION ALL
SELECT currency_code, year, avg(fx_rate), 'feed'
FROM current_quotes ANTI JOIN fx_overrides USING (currency_code)
GROUP BY currency_code, year
