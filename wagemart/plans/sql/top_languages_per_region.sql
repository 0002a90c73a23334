SELECT region,
       row_number() OVER (PARTITION BY region ORDER BY median_adj DESC, language_name)::INTEGER
           AS place,
       language_name, n, median_adj
FROM (
    SELECT region, language_name, count(adj_cents) AS n,
           round(median(adj_cents) / 100)::BIGINT AS median_adj
    FROM fact_languages
    GROUP BY ALL HAVING n >= 30
)
QUALIFY place <= 5
