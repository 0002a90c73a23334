SELECT country_name, language_name, n, n / country_facts AS share,
       share / (world_users / (SELECT count(*) FROM facts)) AS lift
FROM (SELECT country_name, language_name, count(*) AS n FROM fact_languages GROUP BY ALL)
JOIN (SELECT country_name, count(*) AS country_facts FROM facts GROUP BY ALL) USING (country_name)
JOIN (SELECT language_name, count(*) AS world_users FROM fact_languages GROUP BY ALL)
    USING (language_name)
WHERE n >= 30
