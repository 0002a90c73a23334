WITH listings AS (
    SELECT *, count(*) OVER (PARTITION BY language_name) AS users
    FROM fact_languages
    WHERE adj_cents IS NOT NULL
)
SELECT a.language_name AS language_a, b.language_name AS language_b, count(*) AS n,
       n / (a.users + b.users - n) AS jaccard,
       round(median(a.adj_cents) / 100)::BIGINT AS median_adj
FROM listings a JOIN listings b ON a.fact_key = b.fact_key AND a.language_name < b.language_name
GROUP BY a.language_name, b.language_name, a.users, b.users HAVING n >= 200
