-- uses: mapped_staged
SELECT * FROM mapped_staged
QUALIFY row_number() OVER (PARTITION BY country_key, time_key
  ORDER BY staged_at DESC, row_id DESC) = 1
