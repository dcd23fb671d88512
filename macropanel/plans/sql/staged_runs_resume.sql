-- uses: mapped_staged
WITH new_keys AS (
  SELECT country_key, time_key, min(staged_at) AS inserted_at
  FROM mapped_staged ANTI JOIN fact_macro_indicators USING (country_key, time_key)
  GROUP BY ALL
), runs AS (
  SELECT staged_at, count(*) AS staged_rows,
         count(*) FILTER (country_key IS NULL OR time_key IS NULL) AS skipped_rows,
         count(DISTINCT (country_key, time_key)) FILTER (country_key + time_key IS NOT NULL)
           AS n_keys
  FROM keyed_staged GROUP BY ALL
)
SELECT staged_at, staged_rows, skipped_rows,
       (SELECT count(*) FROM new_keys WHERE inserted_at = staged_at) AS inserted_keys,
       n_keys - (SELECT count(*) FROM new_keys WHERE inserted_at = staged_at) AS replaced_keys,
       (SELECT count(*) FROM fact_macro_indicators)
         + (SELECT count(*) FROM new_keys WHERE inserted_at <= staged_at) AS fact_rows
FROM runs
