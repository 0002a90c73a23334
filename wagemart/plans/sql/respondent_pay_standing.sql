SELECT response_id, country_name, comp_adjusted,
       rank() OVER (PARTITION BY country_name ORDER BY comp_adjusted DESC) AS country_rank,
       rank() OVER (ORDER BY comp_adjusted DESC) AS world_rank,
       cume_dist() OVER (PARTITION BY country_name ORDER BY comp_adjusted) AS country_share
FROM adjusted
