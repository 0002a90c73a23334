SELECT region,
       round(median(if(work_mode = 'Remote', adj_cents, NULL)) / 100)::BIGINT AS median_remote,
       round(median(if(work_mode = 'In-person', adj_cents, NULL)) / 100)::BIGINT AS median_inperson
FROM adjusted
GROUP BY region
ORDER BY median_remote DESC NULLS FIRST, region
