-- uses: active_cells, distinct_countries
WITH grid AS (
  SELECT unnest((SELECT list(DISTINCT year) FROM active_cells)) AS year, country,
         position AS column_no
  FROM distinct_countries
)
SELECT * FROM grid LEFT JOIN active_cells USING (year, country)
