SELECT fact_key, response_id, country_name, alpha3, sub_region, region, years_code_pro,
       experience_band, devtype_name, education_level, org_size, work_mode, employment_status,
       industry_name, age_band, coalesce(array_to_string(languages, ';'), '') AS languages,
       comp_usd, comp_adjusted
FROM facts
