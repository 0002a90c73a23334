SELECT region, sub_region, experience_band, count(*) AS n,
       round(median(adj_cents) / 100)::BIGINT AS median_adj
FROM adjusted
WHERE experience_band <> 'Unknown' AND work_mode NOT IN ('Remote', 'Unknown')
GROUP BY ALL HAVING n >= 30
