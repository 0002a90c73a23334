SELECT country_name, sum(ids)::BIGINT AS respondents, respondents - count(*) AS resubmissions,
       max(ids) AS largest_group, min(if(ids > 1, first_id, NULL)) AS example_response_id
FROM (
    SELECT country_name, count(DISTINCT response_id) AS ids, min(response_id) AS first_id
    FROM untrimmed
    GROUP BY country_name, pay, years_code_pro, devtype_name, education_level, org_size, work_mode,
             employment_status, industry_name, age_band, languages
)
GROUP BY country_name
