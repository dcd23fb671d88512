-- uses: report_rows
SELECT country,
       year AS "Reporting Year",
       fx_rate AS "Exchange Rate (Base USD)",
       fx_net_change AS "Net Currency Change",
       fx_yoy_volatility_pct AS "YoY Volatility (%)",
       gdp_growth_pct AS "GDP Growth Rate (%)",
       inflation_rate_pct AS "CPI Inflation Rate (%)"
FROM report_rows
