-- The cleaning rules and the star schema, as common table expressions over the raw tables.
WITH white_space AS (
    SELECT string_agg(chr(code::INTEGER), '') AS padding
    FROM range(1, 12289) AS codes(code)
    WHERE regexp_full_match(chr(code::INTEGER), '[\t-\r\x1c-\x1f\x85\pZ]')
),
master AS (
    SELECT alpha3, sub_region, region,
           if(alpha3 = 'PRK', 'North Korea', trim(country_name, padding)) AS country_name
    FROM country_master, white_space
),
listed AS (
    SELECT * FROM master WHERE sub_region IS NOT NULL AND region IS NOT NULL
),
named_costs AS (
    SELECT c.*, coalesce(a.canonical_name, c.spelling) AS country_canon,
           a.raw_name IS NOT NULL AS aliased,
           c.country = 'Kosovo (Disputed Territory)' AS excluded
    FROM (SELECT *, trim(country, padding) AS spelling FROM cost_indices, white_space) c
    LEFT JOIN country_aliases a ON a.applies_to = 'cost' AND a.raw_name = c.spelling
),
costs AS (
    SELECT country_canon AS country_name,
           if(isnan(COLUMNS('.*_index')), NULL, COLUMNS('.*_index')) AS "\0"
    FROM named_costs
    WHERE NOT excluded
),
geography AS (
    -- Going through text rounds an index as it is written, not as it is stored in binary.
    SELECT row_number() OVER (ORDER BY country_name)::INTEGER AS geography_key,
           country_name, alpha3, sub_region, region,
           cost_of_living_index::VARCHAR::DECIMAL(6, 1) AS col_index,
           rent_index::VARCHAR::DECIMAL(6, 1) AS rent_index,
           cost_of_living_plus_rent_index::VARCHAR::DECIMAL(6, 1) AS col_rent_index,
           groceries_index::VARCHAR::DECIMAL(6, 1) AS groceries_index,
           restaurant_price_index::VARCHAR::DECIMAL(6, 1) AS restaurant_index,
           local_purchasing_power_index::VARCHAR::DECIMAL(6, 1) AS lpp_index
    FROM listed LEFT JOIN costs USING (country_name)
),
answers AS (
    SELECT response_id, country, submitted_at, years_code_pro AS years_answer,
           trim(country, padding) AS spelling,
           coalesce(country IN ('Nomadic', 'Kosovo'), false) AS excluded,
           if(isnan(converted_comp_yearly), NULL, converted_comp_yearly) AS pay,
           CASE WHEN years_code_pro = 'Less than 1 year' THEN 0
                WHEN years_code_pro = 'More than 50 years' THEN 51
                WHEN regexp_full_match(trim(years_code_pro, padding),
                                       '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN try_cast(trunc(try_cast(trim(years_code_pro, padding) AS DOUBLE)) AS SMALLINT)
           END::SMALLINT AS whole_years,
           coalesce(trim(dev_type, padding), 'Unknown') AS devtype_name,
           coalesce(trim(ed_level, padding), 'Unknown') AS education_level,
           coalesce(trim(org_size, padding), 'Unknown') AS org_size,
           coalesce(trim(remote_work, padding), 'Unknown') AS work_mode,
           coalesce(trim(employment, padding), 'Unknown') AS employment_status,
           coalesce(trim(industry, padding), 'Unknown') AS industry_name,
           coalesce(trim(age, padding), 'Unknown') AS age_band,
           [trim(entry, padding)
            FOR entry IN string_split(coalesce(language_have_worked_with, ''), ';')
            IF trim(entry, padding) <> ''] AS entries
    FROM survey_responses, white_space
),
responses AS (
    SELECT r.*, l.*, c.* EXCLUDE (country_name),
           coalesce(a.canonical_name, r.spelling) AS country_canon,
           a.raw_name IS NOT NULL AS aliased,
           list_sort(list_distinct(entries)) AS languages,
           whole_years AS years_code_pro,
           CASE WHEN whole_years <= 2 THEN 'Junior (0-2)'
                WHEN whole_years <= 5 THEN 'Mid (3-5)'
                WHEN whole_years <= 10 THEN 'Senior (6-10)'
                WHEN whole_years > 10 THEN 'Expert (11+)'
                ELSE 'Unknown'
           END AS experience_band,
           if(cost_of_living_index > 0, pay / (cost_of_living_index / 100), NULL) AS pay_adjusted
    FROM answers r
    LEFT JOIN country_aliases a ON a.applies_to = 'survey' AND a.raw_name = r.spelling
    LEFT JOIN listed l ON l.country_name = coalesce(a.canonical_name, r.spelling)
    LEFT JOIN costs c ON c.country_name = l.country_name
),
untrimmed AS (
    SELECT *, round_even(pay * 100, 0) AS usd_cents, round_even(pay_adjusted * 100, 0) AS adj_cents
    FROM responses
    WHERE pay IS NOT NULL AND NOT excluded AND country_name IS NOT NULL
),
bounds AS (
    SELECT quantile_cont(pay, 0.01) AS pay_low, quantile_cont(pay, 0.99) AS pay_high FROM untrimmed
),
facts AS (
    SELECT row_number() OVER (ORDER BY response_id) AS fact_key, untrimmed.*,
           (usd_cents / 100)::DECIMAL(12, 2) AS comp_usd,
           (adj_cents / 100)::DECIMAL(12, 2) AS comp_adjusted
    FROM untrimmed, bounds
    WHERE pay BETWEEN pay_low AND pay_high
),
adjusted AS (
    SELECT * FROM facts WHERE adj_cents IS NOT NULL
),
fact_languages AS (
    SELECT fact_key, country_name, region, adj_cents, unnest(languages) AS language_name FROM facts
),
memberships AS (
    UNPIVOT (
        SELECT fact_key, usd_cents, adj_cents, devtype_name AS dim_devtype,
               education_level AS dim_education, org_size AS dim_orgsize,
               work_mode AS dim_remotework, employment_status AS dim_employment,
               industry_name AS dim_industry, age_band AS dim_age
        FROM facts
    ) ON COLUMNS('^dim_') INTO NAME dimension VALUE member
),
country_medians AS (
    SELECT country_name, alpha3, region, count(*) AS n,
           median(usd_cents) / 100 AS usd, median(adj_cents) / 100 AS adj
    FROM adjusted
    GROUP BY ALL
),
scorecard AS (
    SELECT country_name, alpha3, region, n,
           round(usd)::BIGINT AS median_usd, round(adj)::BIGINT AS median_adj,
           rank() OVER (ORDER BY usd DESC) AS rank_nominal,
           rank() OVER (ORDER BY adj DESC) AS rank_real
    FROM country_medians
    WHERE n >= 30
)
