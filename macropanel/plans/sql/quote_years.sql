SELECT obs_date, try_cast(regexp_extract(obs_date, '^(\d+)(-|$)', 1) AS INTEGER) AS year,
       count(*) AS n_rows
FROM fx_daily GROUP BY obs_date
