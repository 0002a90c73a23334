SELECT submitted_at::DATE AS submitted_day,
       if(excluded OR region IS NULL, 'Unmatched', region) AS region,
       count(DISTINCT response_id) AS respondents,
       count(DISTINCT response_id) FILTER (pay IS NOT NULL) AS with_pay
FROM responses
WHERE submitted_at IS NOT NULL
GROUP BY 1, 2
