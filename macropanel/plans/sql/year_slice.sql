-- uses: yoy_report
SELECT * FROM yoy_report WHERE year = 2024
