SELECT coalesce(s, '** TOTALE EUROPA **') AS sub_region, n, median_adj
FROM (
    SELECT sub_region AS s, count(*) AS n, round(median(adj_cents) / 100)::BIGINT AS median_adj
    FROM adjusted
    WHERE region = 'Europe'
    GROUP BY ROLLUP (s)
)
ORDER BY s IS NULL, median_adj DESC, s
