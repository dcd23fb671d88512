-- uses: yoy_report
SELECT * FROM yoy_report
