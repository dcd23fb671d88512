-- uses: yoy_trend_matrix
WITH pages AS (
  SELECT (column_no - 1) // 10 + 1 AS page, year, list(country ORDER BY column_no) AS names,
         list(fx_yoy_volatility_pct ORDER BY column_no) AS cells
  FROM yoy_trend_matrix GROUP BY ALL
)
SELECT page, year,
       names[1] AS country_1, cells[1] AS pct_1, names[2] AS country_2, cells[2] AS pct_2,
       names[3] AS country_3, cells[3] AS pct_3, names[4] AS country_4, cells[4] AS pct_4,
       names[5] AS country_5, cells[5] AS pct_5, names[6] AS country_6, cells[6] AS pct_6,
       names[7] AS country_7, cells[7] AS pct_7, names[8] AS country_8, cells[8] AS pct_8,
       names[9] AS country_9, cells[9] AS pct_9, names[10] AS country_10, cells[10] AS pct_10
FROM pages
