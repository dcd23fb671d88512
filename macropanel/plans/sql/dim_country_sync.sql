WITH listed AS (
  SELECT * FROM registry QUALIFY ordinal = max(ordinal) OVER (PARTITION BY country_name)
), used_keys AS (
  SELECT country_key FROM dim_countries UNION SELECT country_key FROM fact_macro_indicators
)
SELECT *, 'unlisted' AS action FROM dim_countries ANTI JOIN listed USING (country_name)
UNION ALL
SELECT country_key, country_name, l.currency_code, l.region,
       CASE WHEN l.currency_code = d.currency_code AND l.region IS NOT DISTINCT FROM d.region
            THEN 'unchanged' ELSE 'updated' END
FROM dim_countries d JOIN listed l USING (country_name)
UNION ALL
SELECT (SELECT coalesce(max(country_key), 99)
  FROM used_keys) + row_number() OVER (ORDER BY ordinal),
       country_name, currency_code, region, 'added'
FROM listed ANTI JOIN dim_countries USING (country_name)
