SELECT dimension, member, count(*) AS n,
       round(median(usd_cents) / 100)::BIGINT AS median_usd,
       round(median(adj_cents) / 100)::BIGINT AS median_adj,
       rank() OVER (PARTITION BY dimension ORDER BY median(adj_cents) DESC) AS rank_real
FROM memberships
WHERE adj_cents IS NOT NULL
GROUP BY dimension, member HAVING n >= 30
