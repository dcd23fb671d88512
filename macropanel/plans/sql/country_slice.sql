-- uses: yoy_report
SELECT * FROM yoy_report WHERE country = (SELECT min(country) FROM yoy_report)
