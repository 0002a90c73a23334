SELECT coalesce(r, '** MONDO **') AS region, coalesce(s, '(tutte)') AS sub_region, n, median_adj
FROM (
    SELECT region AS r, sub_region AS s, count(*) AS n,
           round(median(adj_cents) / 100)::BIGINT AS median_adj
    FROM adjusted
    GROUP BY ROLLUP (r, s)
)
ORDER BY r NULLS LAST, s IS NULL, median_adj DESC, s
