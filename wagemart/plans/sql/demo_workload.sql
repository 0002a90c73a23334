SELECT report, line, label, figure::DECIMAL(20, 2) AS figure
FROM (
    SELECT 'D1' AS report, row_number() OVER () AS line, table_name AS label, row_count AS figure
    FROM (${table_inventory})
    UNION ALL
    SELECT 'D2', row_number() OVER (), response_id::VARCHAR, comp_adjusted
    FROM (${country_drill_through})
    UNION ALL
    SELECT 'D3', row_number() OVER (), country_name, median_adj FROM (${top_countries})
    UNION ALL
    SELECT 'D4', row_number() OVER (), sub_region, median_adj FROM (${region_rollup})
    UNION ALL
    SELECT 'D5', row_number() OVER (), language_name, median_adj FROM (${top_languages})
    UNION ALL
    SELECT 'B1', row_number() OVER (), region, median_remote FROM (${remote_vs_inperson_all})
    UNION ALL
    SELECT 'B2', row_number() OVER (), country_name, col_index FROM (${geography_lookup})
    UNION ALL
    SELECT 'B3', row_number() OVER (), country_name, rank_gain FROM (${country_rank_movers})
)
WHERE line <= CASE report WHEN 'D3' THEN 10 WHEN 'D5' THEN 10 WHEN 'B3' THEN 8 ELSE line END
ORDER BY report, line
