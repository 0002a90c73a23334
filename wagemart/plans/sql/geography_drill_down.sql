SELECT ['country', 'sub_region', 'region', 'world'][1 + bit_count(grouping(r, s, c))] AS geo_level,
       coalesce(r, '(all)') AS region, coalesce(s, '(all)') AS sub_region,
       coalesce(c, '(all)') AS country_name, count(*) AS n,
       round(median(usd_cents) / 100)::BIGINT AS median_usd,
       round(median(adj_cents) / 100)::BIGINT AS median_adj
FROM (SELECT region AS r, sub_region AS s, country_name AS c, usd_cents, adj_cents FROM adjusted)
GROUP BY ROLLUP (r, s, c)
