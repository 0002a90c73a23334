SELECT country_name, count(*) OVER () AS n_countries FROM scorecard
ORDER BY country_name
