-- uses: indicator_documents
WITH lists AS (
  SELECT *, json_extract(document, '$[1][*]') AS items FROM indicator_documents
), items AS (
  SELECT response_id, wb_code, indicator_code, unnest(items) AS item,
         generate_subscripts(items, 1)::INTEGER AS item_no
  FROM lists
)
SELECT response_id, item_no, wb_code, indicator_code,
       json_type(item) IS NOT DISTINCT FROM 'OBJECT' AS is_object,
       coalesce(json_type(item, '$.value'), 'NULL') <> 'NULL' AS has_value,
       json_extract_string(item, '$.date') AS period,
       try_cast(regexp_extract(period, '^-?\d+$') AS INTEGER) AS year,
       CASE WHEN json_type(item, '$.value') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN json_extract(item, '$.value')::DOUBLE END AS value
FROM items
