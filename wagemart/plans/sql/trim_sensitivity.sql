WITH cuts AS (
    SELECT unnest([0, 1, 2, 5, 10]) AS trim_percent,
           unnest(quantile_cont(pay, [0, 0.01, 0.02, 0.05, 0.1])) AS low,
           unnest(quantile_cont(pay, [1, 0.99, 0.98, 0.95, 0.9])) AS high
    FROM untrimmed
)
SELECT trim_percent, country_name, count(adj_cents) AS n,
       round(median(adj_cents) / 100)::BIGINT AS median_adj,
       rank() OVER (PARTITION BY trim_percent ORDER BY median(adj_cents) DESC) AS rank_real
FROM untrimmed JOIN cuts ON pay BETWEEN low AND high
GROUP BY trim_percent, country_name HAVING n >= 30
