SELECT country_name, count(*) AS n, round(median(adj_cents) / 100)::BIGINT AS median_adj
FROM adjusted
WHERE years_code_pro > 5 AND work_mode = 'Remote'
GROUP BY ALL HAVING n >= 30
ORDER BY median_adj DESC, country_name LIMIT 10
