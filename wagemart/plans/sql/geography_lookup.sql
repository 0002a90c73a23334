SELECT country_name, alpha3, sub_region, region, col_index
FROM geography
WHERE alpha3 IN ('KOR', 'PRK', 'USA', 'GBR', 'GEO')
ORDER BY country_name
