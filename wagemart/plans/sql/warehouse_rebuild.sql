SELECT dimension AS table_name, count(*) AS row_count FROM (${dim_categorical}) GROUP BY dimension
UNION ALL SELECT 'dim_geography', count(*) FROM geography
UNION ALL SELECT 'dim_experience', count(DISTINCT years_code_pro) + 1 FROM facts
UNION ALL SELECT 'dim_language', count(DISTINCT language_name) FROM fact_languages
UNION ALL SELECT 'fact_survey_response', count(*) FROM facts
UNION ALL SELECT 'bridge_response_language', count(*) FROM fact_languages
