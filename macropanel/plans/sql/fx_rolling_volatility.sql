-- uses: daily_moves
SELECT currency_code, rate_date, fx_rate, count(*) OVER recent::INTEGER AS n_rates,
       avg(fx_rate) OVER recent AS mean_rate, min(fx_rate) OVER recent AS low_rate,
       max(fx_rate) OVER recent AS high_rate,
       100 * sqrt(365 * sum(log_move * log_move) OVER recent / sum(span) OVER recent)
         AS volatility_pct
FROM daily_moves
WINDOW recent AS (PARTITION BY currency_code ORDER BY rate_date RANGE INTERVAL 29 DAYS PRECEDING)
