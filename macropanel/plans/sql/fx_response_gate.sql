-- uses: fx_days
WITH counted AS (
  SELECT response_id, count(*) AS dates, count(year) AS years, count(fx_rate) AS quotes,
         bool_and(well_formed) AS well_formed
  FROM fx_days GROUP BY ALL
)
SELECT response_id, currency_code,
       CASE WHEN status IS DISTINCT FROM 200 THEN 'bad_status'
            WHEN document IS NULL THEN 'bad_json'
            WHEN dates IS NULL THEN 'no_rates'
            WHEN years < dates THEN 'bad_year'
            WHEN NOT well_formed THEN 'bad_quote'
            ELSE 'accepted' END AS verdict,
       CASE WHEN verdict = 'accepted' THEN dates::INTEGER END AS n_dates,
       CASE WHEN verdict = 'accepted' THEN quotes::INTEGER END AS n_quotes,
       row_number() OVER (PARTITION BY currency_code ORDER BY fetched_at DESC, response_id DESC) = 1
         AS is_latest
FROM fx_documents LEFT JOIN counted USING (response_id)
