-- uses: current_quotes
SELECT currency_code, obs_date, fx_rate FROM current_quotes
