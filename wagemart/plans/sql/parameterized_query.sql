SELECT country_name, count(*) AS n, count(*) FILTER (comp_adjusted >= 100000) / n AS share
FROM adjusted
GROUP BY country_name HAVING n >= 30
ORDER BY share DESC, country_name
