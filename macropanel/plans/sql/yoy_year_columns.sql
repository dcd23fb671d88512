-- uses: matrix_cells
SELECT country,
       max(fx_yoy_volatility_pct) FILTER (year = 2020) AS y2020,
       max(fx_yoy_volatility_pct) FILTER (year = 2021) AS y2021,
       max(fx_yoy_volatility_pct) FILTER (year = 2022) AS y2022,
       max(fx_yoy_volatility_pct) FILTER (year = 2023) AS y2023,
       max(fx_yoy_volatility_pct) FILTER (year = 2024) AS y2024,
       max(fx_yoy_volatility_pct) FILTER (year = 2025) AS y2025,
       max(fx_yoy_volatility_pct) FILTER (year = 2026) AS y2026
FROM matrix_cells GROUP BY country
