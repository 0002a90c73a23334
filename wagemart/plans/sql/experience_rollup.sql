SELECT coalesce(band, '(all)') AS experience_band, coalesce(tenure, '(all)') AS years_label,
       count(*) AS n, round(median(adj_cents) / 100)::BIGINT AS median_adj
FROM (
    SELECT experience_band AS band, coalesce(years_code_pro::VARCHAR, 'Unknown') AS tenure,
           adj_cents
    FROM adjusted
)
GROUP BY ROLLUP (band, tenure)
