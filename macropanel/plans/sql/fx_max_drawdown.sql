-- uses: daily_rates
WITH ratios AS (
  SELECT *, fx_rate / min(fx_rate) OVER (PARTITION BY currency_code ORDER BY rate_date) AS ratio
  FROM daily_rates
), ends AS (
  SELECT currency_code, rate_date AS end_date, fx_rate AS end_rate, ratio FROM ratios
  QUALIFY row_number() OVER (PARTITION BY currency_code ORDER BY ratio DESC, rate_date) = 1
), worst AS (
  SELECT currency_code, min(rate_date) AS start_date, end_date,
         arg_min(fx_rate, rate_date) AS start_rate, end_rate
  FROM ends JOIN daily_rates USING (currency_code)
  WHERE rate_date <= end_date AND end_rate / fx_rate = ratio
  GROUP BY ALL
)
SELECT worst.*, (1 - start_rate / end_rate) * 100 AS loss_pct,
       min(rate_date) FILTER (end_rate > start_rate AND rate_date > end_date
         AND fx_rate <= start_rate)
         AS recovery_date
FROM worst JOIN daily_rates USING (currency_code) GROUP BY ALL
