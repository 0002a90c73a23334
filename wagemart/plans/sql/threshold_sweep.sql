SELECT min_n::INTEGER AS min_n, country_name, n,
       count(*) OVER (PARTITION BY min_n) AS n_countries,
       rank() OVER (PARTITION BY min_n ORDER BY usd DESC) AS rank_nominal,
       rank() OVER (PARTITION BY min_n ORDER BY adj DESC) AS rank_real
FROM country_medians JOIN range(10, 201, 5) AS thresholds(min_n) ON n >= min_n
