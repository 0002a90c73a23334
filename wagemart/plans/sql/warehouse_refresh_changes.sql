WITH merged AS (
    SELECT l.country_name, pay,
           if(cost_of_living_index > 0,
              round_even(pay / (cost_of_living_index / 100) * 100, 0), NULL) AS adj_cents
    FROM (
        SELECT *, trim(country, padding) AS spelling FROM (${merge_late_responses}), white_space
    ) m
    LEFT JOIN country_aliases a ON a.applies_to = 'survey' AND a.raw_name = m.spelling
    JOIN listed l ON l.country_name = coalesce(a.canonical_name, m.spelling)
    LEFT JOIN costs c ON c.country_name = l.country_name
    WHERE pay IS NOT NULL AND country NOT IN ('Nomadic', 'Kosovo')
),
both_loads AS (
    SELECT country_name, adj_cents, false AS later FROM facts
    UNION ALL
    SELECT country_name, adj_cents, true FROM merged
    WHERE pay BETWEEN (SELECT quantile_cont(pay, 0.01) FROM merged)
                  AND (SELECT quantile_cont(pay, 0.99) FROM merged)
)
SELECT country_name,
       count(*) FILTER (NOT later) AS facts_before, count(*) FILTER (later) AS facts_after,
       round(median(adj_cents) FILTER (NOT later) / 100)::BIGINT AS median_before,
       round(median(adj_cents) FILTER (later) / 100)::BIGINT AS median_after
FROM both_loads
GROUP BY country_name
