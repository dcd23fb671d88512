-- uses: numbered_report
SELECT * REPLACE (position::INTEGER AS position) FROM numbered_report WHERE position <= 10
