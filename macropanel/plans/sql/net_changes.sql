-- uses: report_rows
SELECT country_key, country, year, fx_rate, fx_net_change FROM report_rows
