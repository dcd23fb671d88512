-- uses: daily_rates
SELECT *, lag(rate_date) OVER days AS previous_date, lag(fx_rate) OVER days AS previous_rate,
       ln(fx_rate / previous_rate) AS log_move, rate_date - previous_date AS span,
       (fx_rate - previous_rate) / previous_rate * 100 AS change_pct
FROM daily_rates
WINDOW days AS (PARTITION BY currency_code ORDER BY rate_date)
