SELECT region, count(*) AS facts, count(DISTINCT country_name) AS countries,
       sum(len(languages))::BIGINT AS bridge_rows,
       min(fact_key) AS first_fact_key, max(fact_key) AS last_fact_key
FROM facts
GROUP BY region
