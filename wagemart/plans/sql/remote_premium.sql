SELECT region, coalesce(c, '(all)') AS country_name,
       count(remote) AS n_remote, count(on_site) AS n_inperson,
       100 * (median(remote) / nullif(median(on_site), 0) - 1) AS premium_percent
FROM (
    SELECT region, country_name AS c, if(work_mode = 'Remote', adj_cents, NULL) AS remote,
           if(work_mode = 'In-person', adj_cents, NULL) AS on_site
    FROM adjusted
)
GROUP BY region, ROLLUP (c) HAVING least(n_remote, n_inperson) >= 30
