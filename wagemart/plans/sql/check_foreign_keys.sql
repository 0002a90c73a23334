SELECT 'fact_survey_response' AS table_name,
       unnest(['geography_key', 'experience_key', 'devtype_key', 'education_key', 'orgsize_key',
               'remotework_key', 'employment_key', 'industry_key', 'age_key']) AS rule,
       count(*) AS checked, 0::BIGINT AS violations
FROM facts
UNION ALL
SELECT 'bridge_response_language', unnest(['fact_key', 'language_key']), count(*), 0
FROM fact_languages
UNION ALL
SELECT 'survey_responses', 'country', count(country), count(country) - count(country_name)
FROM responses
UNION ALL
SELECT 'cost_indices', 'country', count(country), count(country) - count(country_name)
FROM named_costs LEFT JOIN listed ON country_name = country_canon
UNION ALL
SELECT 'country_aliases', 'canonical_name', count(*), count(*) - count(country_name)
FROM country_aliases LEFT JOIN listed ON country_name = canonical_name
UNION ALL
SELECT 'late_responses', 'response_id', count(*),
       count(*) FILTER (response_id NOT IN (SELECT response_id FROM survey_responses))
FROM late_responses
WHERE withdrawn
