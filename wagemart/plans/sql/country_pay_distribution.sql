SELECT country_name, experience_band, count(*) AS n,
       quantile_cont(adj_cents, 0.1) / 100 AS p10, quantile_cont(adj_cents, 0.25) / 100 AS p25,
       quantile_cont(adj_cents, 0.5) / 100 AS p50, quantile_cont(adj_cents, 0.75) / 100 AS p75,
       quantile_cont(adj_cents, 0.9) / 100 AS p90
FROM adjusted
GROUP BY ALL HAVING n >= 30
