-- uses: indicator_items
WITH counted AS (
  SELECT response_id, bool_and(is_object) AS all_objects, count(*) FILTER (has_value) AS items,
         count(year) FILTER (has_value) AS years, count(value) AS numbers
  FROM indicator_items GROUP BY ALL
)
SELECT response_id, wb_code, indicator_code,
       CASE WHEN status IS DISTINCT FROM 200 THEN 'bad_status'
            WHEN document IS NULL THEN 'bad_json'
            WHEN json_type(document, '$[1]') IS DISTINCT
            FROM 'ARRAY' OR NOT all_objects THEN 'no_list'
            WHEN coalesce(items, 0) = 0 THEN 'no_values'
            WHEN years < items THEN 'bad_year'
            WHEN numbers < items THEN 'bad_value'
            ELSE 'accepted' END AS verdict,
       CASE WHEN verdict = 'accepted' THEN items::INTEGER END AS n_values,
       row_number() OVER (
         PARTITION BY wb_code, indicator_code ORDER BY fetched_at DESC, response_id DESC
       ) = 1 AS is_latest
FROM indicator_documents LEFT JOIN counted USING (response_id)
