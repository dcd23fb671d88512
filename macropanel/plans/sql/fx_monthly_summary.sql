-- uses: daily_rates
WITH months AS (
  SELECT currency_code, date_trunc('month', rate_date)::DATE AS month_start,
         count(*)::INTEGER AS n_days, arg_min(fx_rate, rate_date) AS open_rate,
         max(fx_rate) AS high_rate, min(fx_rate) AS low_rate,
         arg_max(fx_rate, rate_date) AS close_rate, avg(fx_rate) AS mean_rate
  FROM daily_rates GROUP BY ALL
)
SELECT m.*, (m.close_rate - e.close_rate) / e.close_rate * 100 AS yoy_pct
FROM months m LEFT JOIN months e
  ON m.currency_code = e.currency_code AND m.month_start = e.month_start + INTERVAL 1 YEAR
