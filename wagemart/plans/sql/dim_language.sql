SELECT DISTINCT dense_rank() OVER (ORDER BY language_name)::INTEGER AS language_key, language_name
FROM fact_languages
