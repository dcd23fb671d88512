-- uses: valid_quotes
SELECT currency_code, rate_date, year(rate_date)::INTEGER AS year, quote_id, fx_rate
FROM valid_quotes
QUALIFY row_number() OVER (
  PARTITION BY currency_code, rate_date ORDER BY published_at DESC, quote_id DESC
) = 1
