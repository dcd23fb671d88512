SELECT * FROM fact_macro_indicators
