WITH centred AS (
    SELECT response_id, country_name, pay, ln(pay) - median(ln(pay)) OVER peers AS gap
    FROM untrimmed
    WHERE pay > 0 AND isfinite(pay)
    WINDOW peers AS (PARTITION BY country_name)
    QUALIFY count(*) OVER peers >= 30
)
SELECT response_id, country_name, pay,
       gap / nullif(median(abs(gap)) OVER (PARTITION BY country_name), 0) AS score,
       pay BETWEEN pay_low AND pay_high AS survives_trim
FROM centred, bounds
QUALIFY abs(score) > 5
