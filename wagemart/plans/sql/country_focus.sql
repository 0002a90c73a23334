SELECT * EXCLUDE (alpha3, rank_nominal), rank_nominal - rank_real AS rank_gain
FROM scorecard
WHERE country_name = 'Georgia'
