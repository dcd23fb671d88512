SELECT *, try_cast(obs_date AS DATE) AS rate_date FROM fx_daily
WHERE isfinite(fx_rate) AND fx_rate > 0
  AND regexp_full_match(obs_date, '\d{4}-\d\d-\d\d') AND rate_date >= DATE '0001-01-01'
