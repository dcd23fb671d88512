-- uses: star
SELECT f.*, e.fx_rate AS earlier_rate, e.inflation_rate_pct AS earlier_inflation,
       CASE WHEN f.fx_rate > 0 AND e.fx_rate > 0 THEN (f.fx_rate - e.fx_rate) / e.fx_rate * 100 END
         AS change
FROM star f LEFT JOIN star e ON f.country_key = e.country_key AND f.year = e.year + 1
