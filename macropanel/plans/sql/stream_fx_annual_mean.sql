-- uses: valid_quotes
WITH days AS (
  SELECT currency_code, rate_date, last(fx_rate ORDER BY published_at, quote_id) AS rate
  FROM valid_quotes WHERE published_at::DATE - rate_date <= 30 GROUP BY ALL
)
SELECT currency_code, year(rate_date)::INTEGER AS year, avg(rate) AS fx_rate, count(*) AS n_days,
       max(rate_date) AS last_date
FROM days GROUP BY ALL
