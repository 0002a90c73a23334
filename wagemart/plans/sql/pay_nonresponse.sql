SELECT attribute, member, count(*) AS responses, count(pay) AS with_pay,
       count(pay) / count(*) AS disclosure_rate
FROM responses UNPIVOT (member FOR attribute IN (
    region, experience_band, devtype_name, education_level, org_size, work_mode, employment_status,
    industry_name, age_band))
WHERE NOT excluded AND country_name IS NOT NULL
GROUP BY attribute, member HAVING count(*) >= 30
