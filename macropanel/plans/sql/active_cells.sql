-- uses: matrix_cells
SELECT * FROM matrix_cells QUALIFY count(fx_yoy_volatility_pct) OVER (PARTITION BY year) > 0
