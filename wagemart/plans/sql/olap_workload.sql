SELECT 'top_countries' AS report, row_number() OVER () AS line, country_name AS label, n, median_adj
FROM (${top_countries})
UNION ALL
SELECT 'country_rank_movers', row_number() OVER (), country_name, n, median_adj
FROM (${country_rank_movers})
UNION ALL
SELECT 'geography_rollup', row_number() OVER (), region || ' / ' || sub_region, n, median_adj
FROM (${geography_rollup})
UNION ALL
SELECT 'experience_by_region', row_number() OVER (), experience_band || ' / ' || region,
       n, median_adj
FROM (${experience_by_region})
UNION ALL
SELECT 'top_countries_for_role', row_number() OVER (), country_name, n, median_adj
FROM (${top_countries_for_role})
UNION ALL
SELECT 'remote_vs_inperson', row_number() OVER (), region, n_remote, median_remote
FROM (${remote_vs_inperson})
UNION ALL
SELECT 'top_languages', row_number() OVER (), language_name, n, median_adj
FROM (${top_languages})
UNION ALL
SELECT 'top_countries_full_time', row_number() OVER (), country_name, n, median_adj
FROM (${top_countries_full_time})
ORDER BY report, line
