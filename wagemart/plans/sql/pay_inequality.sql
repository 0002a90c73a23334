SELECT country_name, n, 2 * sum(place * usd_cents) / (n * sum(usd_cents)) - (n + 1) / n AS gini,
       sum(usd_cents * least(greatest(place - 0.9 * n, 0), 1)) / sum(usd_cents) AS top_tenth_share
FROM (
    SELECT country_name, usd_cents, count(*) OVER (PARTITION BY country_name) AS n,
           row_number() OVER (PARTITION BY country_name ORDER BY usd_cents) AS place
    FROM facts
    WHERE usd_cents > 0
)
WHERE n >= 30
GROUP BY country_name, n
