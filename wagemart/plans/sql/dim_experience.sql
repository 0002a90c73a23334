SELECT 0 AS experience_key, NULL::SMALLINT AS years_code_pro, 'Unknown' AS experience_band
UNION
SELECT dense_rank() OVER (ORDER BY years_code_pro)::INTEGER, years_code_pro, experience_band
FROM facts
WHERE years_code_pro IS NOT NULL
