-- uses: star, yearly_rates
SELECT country_key, year, currency_code, fx_rate AS stored_rate, mean_rate AS feed_rate,
       coalesce(n_days, 0) AS n_days, fx_rate / mean_rate AS ratio,
       CASE WHEN mean_rate IS NULL THEN 'no_feed'
            WHEN fx_rate IS NULL THEN 'no_stored'
            WHEN ratio < 0.98 OR ratio > 1.02 THEN 'mismatch'
            ELSE 'match' END AS verdict
FROM star LEFT JOIN yearly_rates USING (currency_code, year)
WHERE year BETWEEN 2020 AND 2026
