SELECT experience_band, region, count(*) AS n, round(median(adj_cents) / 100)::BIGINT AS median_adj
FROM adjusted
WHERE years_code_pro IS NOT NULL
GROUP BY ALL HAVING n >= 30
ORDER BY experience_band, median_adj DESC, region
