SELECT * FROM indicator_obs WHERE year IS NOT NULL AND isfinite(value)
