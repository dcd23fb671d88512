-- uses: quote_years
WITH counting AS (
  SELECT * FROM fx_daily JOIN quote_years USING (obs_date) WHERE year IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY currency_code, obs_date ORDER BY published_at DESC, quote_id DESC
  ) = 1
)
SELECT currency_code, year, avg(fx_rate) FILTER (isfinite(fx_rate)) AS fx_rate, count(*) AS n_dates,
       count(*) FILTER (isfinite(counting.fx_rate)) AS n_rates
FROM counting GROUP BY currency_code, year
