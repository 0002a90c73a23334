SELECT region,
       max(cell) FILTER (experience_band = 'Junior (0-2)') AS junior,
       max(cell) FILTER (experience_band = 'Mid (3-5)') AS mid,
       max(cell) FILTER (experience_band = 'Senior (6-10)') AS senior,
       max(cell) FILTER (experience_band = 'Expert (11+)') AS expert
FROM (
    SELECT region, experience_band,
           if(count(*) >= 30, round(median(adj_cents) / 100)::BIGINT, NULL) AS cell
    FROM adjusted
    GROUP BY region, experience_band
)
GROUP BY region
