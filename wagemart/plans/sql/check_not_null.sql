SELECT 'survey_responses' AS table_name,
       unnest(['response_id', 'country', 'converted_comp_yearly']) AS rule, count(*) AS checked,
       count(*) - unnest([count(response_id), count(country), count(pay)]) AS violations
FROM answers
UNION ALL
SELECT 'country_master', unnest(['alpha3', 'country_name', 'sub_region', 'region']), count(*),
       count(*) - unnest([count(alpha3), count(country_name), count(sub_region), count(region)])
FROM country_master
UNION ALL
SELECT 'cost_indices', unnest(['country', 'cost_of_living_index']), count(*),
       count(*) - unnest([count(country), count(*) FILTER (NOT isnan(cost_of_living_index))])
FROM cost_indices
