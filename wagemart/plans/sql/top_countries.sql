SELECT country_name, n, median_usd, median_adj FROM scorecard
ORDER BY median_adj DESC, country_name LIMIT 15
