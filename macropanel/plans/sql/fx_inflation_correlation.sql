-- uses: yearly_changes
WITH measured AS (
  SELECT c.country_key, i.year - c.year AS delay, count(*)::INTEGER AS n,
         CASE WHEN n >= 5 AND count(DISTINCT change) > 1
           AND count(DISTINCT i.inflation_rate_pct) > 1
              THEN corr(change, i.inflation_rate_pct) END AS pearson
  FROM yearly_changes c JOIN star i ON c.country_key = i.country_key AND i.year - c.year IN (0, 1)
  WHERE change + i.inflation_rate_pct IS NOT NULL
  GROUP BY c.country_key, delay
)
SELECT country_key,
       coalesce(max(n) FILTER (delay = 0), 0) AS n_same,
       max(pearson) FILTER (delay = 0) AS corr_same,
       coalesce(max(n) FILTER (delay = 1), 0) AS n_next,
       max(pearson) FILTER (delay = 1) AS corr_next
FROM star LEFT JOIN measured USING (country_key) GROUP BY country_key
