-- uses: yearly_rates
WITH RECURSIVE paths AS (
  SELECT y.currency_code,
         list((y.mean_rate - e.mean_rate) / e.mean_rate * 100 ORDER BY y.year) AS changes
  FROM yearly_rates y JOIN yearly_rates e
    ON y.currency_code = e.currency_code AND y.year = e.year + 1
  WHERE y.year BETWEEN 2021 AND 2026
  GROUP BY ALL HAVING count(*) = 6
), links AS (
  SELECT a.currency_code AS one, b.currency_code AS other
  FROM paths a JOIN paths b
    ON list_max([abs(a.changes[n] - b.changes[n]) FOR n IN range(1, 7)]) <= 0.5
), reached(currency_code, member) AS (
  SELECT currency_code, currency_code FROM paths
  UNION
  SELECT currency_code, other FROM reached JOIN links ON member = one
)
SELECT currency_code, min(member) AS bloc_code, count(*) AS bloc_size FROM reached GROUP BY ALL
