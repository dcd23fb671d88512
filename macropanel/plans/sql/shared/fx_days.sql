-- uses: fx_documents
WITH days AS (
  SELECT response_id, currency_code,
         unnest(json_keys(document, '$.rates')) AS obs_date,
         unnest(json_extract(document, '$.rates.*')) AS quotes
  FROM fx_documents
  WHERE json_type(document, '$.rates') = 'OBJECT'
), picked AS (
  SELECT *, json_extract(quotes, '/' || currency_code) AS quote,
         coalesce(json_type(quote), 'NULL') AS kind
  FROM days
)
SELECT response_id, currency_code, obs_date,
       try_cast(regexp_extract(obs_date, '^(\d+)(-|$)', 1) AS INTEGER) AS year,
       try_cast(quote AS DOUBLE) AS fx_rate,
       json_type(quotes) IS NOT DISTINCT FROM 'OBJECT'
         AND kind IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT') AS well_formed
FROM picked
