SELECT country_name,
       CASE WHEN listed.country_name IS NULL THEN 'not_in_geography'
            WHEN costs.country_name IS NULL THEN 'no_cost_row'
            WHEN cost_of_living_index > 0 THEN 'covered'
            ELSE 'no_index'
       END AS status,
       (SELECT count(*) FROM facts WHERE facts.country_name = listed.country_name) AS facts
FROM listed FULL JOIN costs USING (country_name)
