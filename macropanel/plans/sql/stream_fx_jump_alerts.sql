-- uses: daily_moves
SELECT currency_code, rate_date, fx_rate, previous_date, previous_rate, change_pct
FROM daily_moves WHERE span <= 7 AND abs(change_pct) > 5
