-- uses: daily_rates
WITH base AS (
  SELECT * FROM daily_rates WHERE currency_code = (
    SELECT currency_code FROM registry WHERE currency_code <> 'USD' GROUP BY currency_code
    ORDER BY count(*) DESC, currency_code LIMIT 1
  )
)
SELECT d.currency_code, d.year, b.currency_code AS base_code, count(*) AS n_days,
       avg(d.fx_rate / b.fx_rate) AS cross_rate
FROM daily_rates d ASOF JOIN base b ON d.rate_date >= b.rate_date
WHERE d.rate_date - b.rate_date <= 7
GROUP BY ALL
