SELECT f.*, country_name, sub_region, region, col_index
FROM geography g, (${fact_table}) f
WHERE g.geography_key = f.geography_key AND comp_adjusted IS NOT NULL
