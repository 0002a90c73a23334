SELECT response_id, country_name, facts.sub_region, experience_band, devtype_name, work_mode,
       comp_usd, col_index, comp_adjusted
FROM facts JOIN geography USING (country_name)
WHERE country_name = 'Georgia'
ORDER BY comp_adjusted DESC NULLS FIRST, response_id LIMIT 5
