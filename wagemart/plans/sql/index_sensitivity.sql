SELECT index_name, country_name, count(*) AS n, round(median(cents) / 100)::BIGINT AS median_adj,
       rank() OVER (PARTITION BY index_name ORDER BY median(cents) DESC) AS rank_real
FROM (
    SELECT index_name, country_name, round_even(pay / (figure / 100) * 100, 0) AS cents
    FROM facts UNPIVOT (figure FOR index_name IN (
        cost_of_living_index, rent_index, cost_of_living_plus_rent_index, groceries_index,
        restaurant_price_index))
    WHERE figure > 0
)
GROUP BY index_name, country_name HAVING n >= 30
