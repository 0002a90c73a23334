SELECT region, count(remote) AS n_remote, count(on_site) AS n_inperson,
       round(median(remote) / 100)::BIGINT AS median_remote,
       round(median(on_site) / 100)::BIGINT AS median_inperson
FROM (
    SELECT region, if(work_mode = 'Remote', adj_cents, NULL) AS remote,
           if(work_mode = 'In-person', adj_cents, NULL) AS on_site
    FROM adjusted
)
GROUP BY region HAVING least(n_remote, n_inperson) >= 30
ORDER BY median_remote DESC, region
