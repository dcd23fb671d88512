-- uses: fx_response_gate, name_keys, finite_facts
SELECT ordinal, year, country_key, currency_code,
       CASE WHEN verdict IS NULL THEN 'no_response'
            WHEN verdict = 'bad_status' THEN verdict
            ELSE 'bad_body' END AS cause,
       fx_rate AS stored_rate
FROM registry
LEFT JOIN (SELECT * FROM fx_response_gate WHERE is_latest) USING (currency_code)
JOIN name_keys USING (country_name)
JOIN finite_facts USING (country_key)
JOIN dim_time USING (time_key)
WHERE currency_code NOT IN (SELECT currency_code FROM fx_overrides)
  AND verdict IS DISTINCT FROM 'accepted'
  AND year BETWEEN 2020 AND 2026 AND fx_rate > 0 AND fx_rate <> 1
