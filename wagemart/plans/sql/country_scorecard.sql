SELECT * FROM scorecard
ORDER BY median_adj DESC, country_name
