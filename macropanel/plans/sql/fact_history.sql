-- uses: staged_without_nan
WITH deliveries AS (
  SELECT *, [fx_rate, gdp, inflation] AS measures
  FROM (SELECT DISTINCT * FROM staged_without_nan WHERE year IS NOT NULL)
  QUALIFY row_id = max(row_id) OVER (PARTITION BY country_name, year, staged_at)
), marked AS (
  SELECT *, measures IS DISTINCT FROM
            lag(measures) OVER (PARTITION BY country_name, year ORDER BY staged_at) AS differs
  FROM deliveries
), numbered AS (
  SELECT *, count_if(differs) OVER (PARTITION BY country_name, year ORDER BY staged_at)::INTEGER
            AS version_no
  FROM marked
)
SELECT country_name, year, version_no, fx_rate, gdp, inflation, min(staged_at) AS valid_from,
       lead(min(staged_at)) OVER (PARTITION BY country_name, year ORDER BY version_no) AS valid_to,
       count(*) AS n_runs
FROM numbered GROUP BY country_name, year, version_no, fx_rate, gdp, inflation
