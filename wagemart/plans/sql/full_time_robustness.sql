WITH full_time AS (
    SELECT country_name, count(*) AS employees,
           if(count(*) >= 30,
              rank() OVER (PARTITION BY count(*) >= 30 ORDER BY median(adj_cents) DESC),
              NULL) AS rank_full_time
    FROM adjusted
    WHERE employment_status = 'Employed, full-time'
    GROUP BY country_name
)
SELECT country_name, n AS n_all, coalesce(employees, 0) AS n_full_time, rank_real AS rank_all,
       rank_full_time, rank_real - rank_full_time AS rank_gain
FROM scorecard LEFT JOIN full_time USING (country_name)
