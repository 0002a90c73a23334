SELECT *,
       ((200 * bridge_rows + facts) // nullif(2 * facts, 0) * 0.01)::DECIMAL(12, 2)
           AS languages_per_fact
FROM (
    SELECT count(*) AS facts, count(*) - count(comp_adjusted) AS facts_unadjusted,
           count(DISTINCT country_name) AS countries,
           coalesce(sum(len(languages)), 0)::BIGINT AS bridge_rows
    FROM facts
)
