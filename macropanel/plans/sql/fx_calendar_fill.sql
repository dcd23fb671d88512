-- uses: daily_rates
WITH calendar AS (
  SELECT currency_code,
         unnest(generate_series(min(rate_date), max(rate_date), INTERVAL 1 DAY))::DATE AS rate_date
  FROM daily_rates GROUP BY currency_code
)
SELECT c.currency_code, c.rate_date, fx_rate, (c.rate_date - d.rate_date)::INTEGER AS age_days
FROM calendar c
ASOF JOIN daily_rates d ON c.currency_code = d.currency_code AND c.rate_date >= d.rate_date
