SELECT pct::INTEGER AS pct, n, low + position % 1 * (high - low) AS pay
FROM (
    SELECT pct, n, (n - 1) * pct / 100 AS position,
           amounts[floor(position)::BIGINT + 1] AS low, amounts[ceil(position)::BIGINT + 1] AS high
    FROM (SELECT count(*) AS n, list(pay ORDER BY pay) AS amounts FROM answers WHERE isfinite(pay)),
         range(101) AS percents(pct)
)
ORDER BY pct
