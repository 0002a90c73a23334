WITH occurrences AS (
    SELECT 1 AS id, count(*) AS n FROM survey_responses GROUP BY response_id
    UNION ALL
    SELECT 2, count(*) FROM (SELECT response_id, unnest(entries) AS entry FROM answers)
    GROUP BY response_id, entry
    UNION ALL SELECT 3, count(*) FROM late_responses GROUP BY delivery_id
    UNION ALL SELECT 4, count(*) FROM master GROUP BY alpha3
    UNION ALL SELECT 5, count(*) FROM master GROUP BY country_name
    UNION ALL SELECT 6, count(*) FROM named_costs GROUP BY country_canon
)
SELECT table_name, rule, coalesce(sum(n), 0)::BIGINT AS checked,
       count(*) FILTER (n > 1) AS violations, checked - count(n) AS surplus
FROM (VALUES
    (1, 'survey_responses', 'response_id'), (2, 'survey_responses', 'response_language'),
    (3, 'late_responses', 'delivery_id'), (4, 'country_master', 'alpha3'),
    (5, 'country_master', 'country_name'), (6, 'cost_indices', 'country')
) AS rules(id, table_name, rule)
LEFT JOIN occurrences USING (id)
GROUP BY table_name, rule
