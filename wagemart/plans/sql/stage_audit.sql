SELECT (SELECT count(*) FROM survey_responses) AS raw_rows,
       (SELECT count(pay) FROM answers) AS with_pay,
       (SELECT count(pay) FROM answers WHERE NOT excluded) AS not_excluded,
       (SELECT count(*) FROM untrimmed) AS matched,
       pay_low, pay_high,
       (SELECT count(*) FROM facts) AS facts,
       (SELECT count(*) FROM listed) AS geography_rows,
       (SELECT count(DISTINCT language_name) FROM fact_languages) AS language_rows,
       (SELECT count(*) FROM fact_languages) AS bridge_rows
FROM bounds
