SELECT 'survey_responses' AS table_name, 'converted_comp_yearly' AS rule, count(pay) AS checked,
       count(*) FILTER (isinf(pay) OR abs(round_even(pay * 100, 0)) >= 1e12) AS violations
FROM answers
UNION ALL
SELECT 'survey_responses', 'years_code_pro', count(years_answer),
       count(years_answer) - count(whole_years)
FROM answers
UNION ALL
SELECT 'country_master', 'alpha3', count(alpha3), count(*) FILTER (length(alpha3) > 3)
FROM country_master
UNION ALL
SELECT 'cost_indices', rule, count(*) FILTER (NOT isnan(figure)),
       count(*) FILTER (NOT isnan(figure) AND (figure <= 0 OR figure >= 99999.95))
FROM (FROM cost_indices UNION ALL BY NAME SELECT NULL AS country)
UNPIVOT INCLUDE NULLS (figure FOR rule IN (COLUMNS('_index$')))
GROUP BY rule
