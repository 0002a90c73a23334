SELECT response_id, country, pay,
       CASE WHEN pay IS NULL THEN 'no_pay'
            WHEN excluded THEN 'excluded_place'
            WHEN country_name IS NULL THEN 'unmatched_country'
            WHEN pay < pay_low THEN 'below_trim'
            WHEN pay > pay_high THEN 'above_trim'
       END AS reason
FROM responses, bounds
WHERE reason IS NOT NULL
