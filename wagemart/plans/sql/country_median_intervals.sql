WITH intervals AS (
    SELECT country_name, count(*) AS n, floor(n / 2 - sqrt(n))::BIGINT AS j,
           list(comp_adjusted ORDER BY comp_adjusted)[j] AS median_low,
           list(comp_adjusted ORDER BY comp_adjusted DESC)[j] AS median_high
    FROM adjusted
    GROUP BY country_name HAVING n >= 30
)
SELECT * EXCLUDE (j),
       (SELECT 1 + count(*) FROM intervals o WHERE o.median_low > i.median_high) AS best_rank,
       (SELECT count(*) FROM intervals o WHERE o.median_high >= i.median_low) AS worst_rank
FROM intervals i
