SELECT applies_to, country AS raw_name, country_canon,
       CASE WHEN excluded THEN 'excluded'
            WHEN country_name IS NULL THEN 'unmatched'
            WHEN aliased THEN 'aliased'
            ELSE 'direct'
       END AS outcome,
       count(*) AS n
FROM (
    SELECT 'survey' AS applies_to, country, country_canon, excluded, aliased FROM responses
    UNION ALL
    SELECT 'cost', country, country_canon, excluded, aliased FROM named_costs
)
LEFT JOIN listed ON country_name = country_canon
WHERE country IS NOT NULL
GROUP BY ALL
