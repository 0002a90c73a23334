SELECT DISTINCT ON (response_id)
       response_id, delivery_id, coalesce(withdrawn, false) AS withdrawn,
       if(withdrawn, NULL, country) AS country,
       if(withdrawn, NULL, if(isnan(converted_comp_yearly), NULL, converted_comp_yearly)) AS pay
FROM late_responses
QUALIFY rank() OVER (PARTITION BY response_id ORDER BY received_at DESC, delivery_id DESC) = 1
