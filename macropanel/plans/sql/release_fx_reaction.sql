-- uses: valid_quotes
WITH known AS (
  SELECT DISTINCT currency_code AS code, published_at AS since,
         max({'day': rate_date, 'at': published_at, 'id': quote_id, 'rate': fx_rate}) OVER (
           PARTITION BY currency_code ORDER BY published_at
         ) AS quote
  FROM valid_quotes
), releases AS (
  SELECT DISTINCT obs_id, ordinal, indicator, year, value, published_at, currency_code
  FROM indicator_obs JOIN registry USING (wb_code)
  WHERE indicator IN ('gdp', 'inflation') AND year IS NOT NULL AND isfinite(value)
)
SELECT releases.*, b.quote.day AS date_before, b.quote.rate AS rate_before,
       a.quote.day AS date_after, a.quote.rate AS rate_after,
       CASE WHEN date_after > date_before
            THEN (rate_after - rate_before) / rate_before * 100 END AS change_pct
FROM releases
ASOF LEFT JOIN known b ON b.code = currency_code AND published_at >= b.since
ASOF LEFT JOIN known a ON a.code = currency_code AND published_at + INTERVAL 168 HOUR >= a.since
