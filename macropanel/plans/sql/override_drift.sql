-- uses: yearly_rates
SELECT currency_code, year, CASE WHEN isfinite(fx_rate) THEN fx_rate END AS override_rate,
       mean_rate AS feed_rate, override_rate / feed_rate AS ratio,
       CASE WHEN fx_overrides.year IS NULL THEN 'not_overridden'
            WHEN override_rate IS NULL THEN 'empty_override'
            WHEN feed_rate IS NULL THEN 'no_feed'
            WHEN ratio BETWEEN 0.98 AND 1.02 THEN 'match'
            ELSE 'drifted' END AS verdict
FROM fx_overrides FULL JOIN yearly_rates USING (currency_code, year)
WHERE currency_code IN (SELECT currency_code FROM fx_overrides)
