SELECT response_id, count(*) AS copies, country,
       if(isnan(converted_comp_yearly), NULL, converted_comp_yearly) AS pay,
       language_have_worked_with
FROM survey_responses
GROUP BY ALL
