-- uses: daily_rates
SELECT currency_code, rate_date, quote_id, fx_rate, median(fx_rate) OVER around AS local_median,
       fx_rate / local_median AS ratio
FROM daily_rates
WINDOW around AS (PARTITION BY currency_code
  ORDER BY rate_date ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
QUALIFY count(*) OVER around >= 5 AND (ratio > 3 OR ratio < 1 / 3)
