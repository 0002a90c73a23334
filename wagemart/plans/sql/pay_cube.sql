SELECT coalesce(r, '(all)') AS region, coalesce(e, '(all)') AS experience_band,
       coalesce(d, '(all)') AS devtype_name, coalesce(w, '(all)') AS work_mode,
       count(*) AS n, round(median(adj_cents) / 100)::BIGINT AS median_adj
FROM (
    SELECT region AS r, experience_band AS e, devtype_name AS d, work_mode AS w, adj_cents
    FROM adjusted
)
GROUP BY CUBE (r, e, d, w) HAVING n >= 30
