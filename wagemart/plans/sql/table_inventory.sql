SELECT table_name, row_count, table_role
FROM (${warehouse_rebuild})
JOIN (VALUES
    ('fact_survey_response', 'One row per kept response, with nominal and adjusted pay'),
    ('bridge_response_language', 'One row per fact and language that it lists'),
    ('dim_geography', 'Countries with their sub-region, region and price indices'),
    ('dim_experience', 'Years of professional work and their bands'),
    ('dim_language', 'Programming languages, reached through the bridge')
) AS roles(table_name, table_role) USING (table_name)
ORDER BY row_count DESC, table_name
