WITH rivals AS (
    SELECT country_name, cost_of_living_index, adj_cents,
           count(*) OVER (PARTITION BY country_name) AS n
    FROM adjusted QUALIFY n >= 30
), amounts AS (
    SELECT *, count(*) AS facts FROM rivals GROUP BY ALL
)
SELECT a.country_name AS country_a, b.country_name AS country_b, a.n AS n_a, b.n AS n_b,
       60000 * b.cost_of_living_index / a.cost_of_living_index AS equivalent_usd,
       sum(a.facts * b.facts * (1 + sign(a.adj_cents - b.adj_cents))) / 2 / sum(a.facts * b.facts)
           AS win_share
FROM amounts a JOIN amounts b ON a.country_name <> b.country_name
GROUP BY ALL
