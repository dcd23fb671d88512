-- uses: overridden_rates, fallback_rates
SELECT * FROM overridden_rates SEMI JOIN registry USING (currency_code)
UNION ALL
SELECT * FROM fallback_rates
