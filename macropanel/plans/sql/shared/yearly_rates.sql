-- uses: daily_rates
SELECT currency_code, year, avg(fx_rate) AS mean_rate, count(*) AS n_days
FROM daily_rates GROUP BY ALL
