SELECT country_name, median_usd, median_adj FROM (${top_countries})
ORDER BY median_adj, country_name
