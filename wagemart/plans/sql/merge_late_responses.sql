SELECT DISTINCT response_id, 'kept' AS origin, NULL::BIGINT AS delivery_id, country,
       if(isnan(converted_comp_yearly), NULL, converted_comp_yearly) AS pay,
       language_have_worked_with
FROM survey_responses ANTI JOIN late_responses USING (response_id)
UNION ALL
SELECT response_id,
       if(response_id IN (SELECT response_id FROM survey_responses), 'updated', 'inserted'),
       delivery_id, country, if(isnan(converted_comp_yearly), NULL, converted_comp_yearly),
       language_have_worked_with
FROM late_responses
QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY received_at DESC, delivery_id DESC) = 1
    AND withdrawn IS NOT TRUE
