SELECT country_name, n, median_adj, rank_real FROM scorecard
