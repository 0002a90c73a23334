SELECT language_name, count(*) AS n, median(100 * (adj_cents / peer_cents - 1)) AS premium_percent
FROM (
    SELECT unnest(languages) AS language_name, adj_cents,
           median(adj_cents) OVER (PARTITION BY country_name, experience_band) AS peer_cents
    FROM adjusted
)
WHERE peer_cents > 0
GROUP BY language_name HAVING n >= 200
ORDER BY premium_percent DESC, language_name
