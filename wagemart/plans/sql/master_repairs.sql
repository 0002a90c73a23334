SELECT alpha3, raw.country_name AS raw_name, m.country_name,
       CASE WHEN m.sub_region IS NULL OR m.region IS NULL THEN 'dropped'
            WHEN m.country_name <> trim(raw.country_name, padding) THEN 'renamed'
            WHEN m.country_name <> raw.country_name THEN 'stripped'
       END AS repair,
       (SELECT count(*) FROM responses WHERE country_canon = m.country_name) AS responses
FROM master m JOIN country_master raw USING (alpha3), white_space
WHERE repair IS NOT NULL
