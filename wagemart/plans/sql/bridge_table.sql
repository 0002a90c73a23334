SELECT fact_key, dense_rank() OVER (ORDER BY language_name)::INTEGER AS language_key
FROM fact_languages
