-- uses: daily_moves
SELECT currency_code, year, count(*) AS n_moves, sum(span)::BIGINT AS span_days,
       100 * sqrt(365 * sum(log_move * log_move) / sum(span)) AS volatility_pct,
       max(abs(log_move)) AS largest_move
FROM daily_moves WHERE span IS NOT NULL GROUP BY ALL
