-- uses: incoming_facts
SELECT * FROM fact_macro_indicators ANTI JOIN incoming_facts USING (country_key, time_key)
UNION ALL
SELECT country_key, time_key, fx_rate, gdp, inflation FROM incoming_facts
