SELECT * EXCLUDE (alpha3, region), rank_nominal - rank_real AS rank_gain FROM scorecard
ORDER BY rank_gain DESC, median_adj DESC, country_name LIMIT 20
