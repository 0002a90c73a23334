WITH member_keys AS (
    SELECT fact_key,
           max(member_key) FILTER (dimension = 'dim_devtype') AS devtype_key,
           max(member_key) FILTER (dimension = 'dim_education') AS education_key,
           max(member_key) FILTER (dimension = 'dim_orgsize') AS orgsize_key,
           max(member_key) FILTER (dimension = 'dim_remotework') AS remotework_key,
           max(member_key) FILTER (dimension = 'dim_employment') AS employment_key,
           max(member_key) FILTER (dimension = 'dim_industry') AS industry_key,
           max(member_key) FILTER (dimension = 'dim_age') AS age_key
    FROM memberships JOIN (${dim_categorical}) USING (dimension, member)
    GROUP BY fact_key
)
SELECT fact_key, response_id, geography_key, experience_key, member_keys.* EXCLUDE (fact_key),
       comp_usd, comp_adjusted
FROM facts
JOIN geography USING (country_name)
JOIN member_keys USING (fact_key)
JOIN (${dim_experience}) e ON e.years_code_pro IS NOT DISTINCT FROM facts.years_code_pro
