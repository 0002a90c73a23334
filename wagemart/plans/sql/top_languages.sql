SELECT language_name, count(adj_cents) AS n, round(median(adj_cents) / 100)::BIGINT AS median_adj
FROM fact_languages
GROUP BY ALL HAVING n >= 200
ORDER BY median_adj DESC, language_name LIMIT 15
