SELECT response_id, years_code_pro, experience_band,
       years_answer IS NOT NULL AND years_code_pro IS NULL AS unreadable
FROM responses
