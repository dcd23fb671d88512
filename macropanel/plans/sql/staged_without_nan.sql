-- Not isnan, which DuckDB may answer from Parquet statistics that leave NaN out.
SELECT row_id, staged_at, wb_code, country_name, year,
       if(isfinite(fx_rate) OR isinf(fx_rate), fx_rate, NULL) AS fx_rate,
       if(isfinite(gdp) OR isinf(gdp), gdp, NULL) AS gdp,
       if(isfinite(inflation) OR isinf(inflation), inflation, NULL) AS inflation,
       fx_source
FROM staged_panel
