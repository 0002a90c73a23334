WITH cells AS (
    SELECT column_name, raw, trim(raw, padding) AS stripped, is_row
    FROM (SELECT *, true AS is_row FROM survey_responses UNION ALL BY NAME SELECT false AS is_row)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (
        country, years_code_pro, dev_type, ed_level, org_size, remote_work, employment, industry,
        age, language_have_worked_with, remarks)), white_space
),
commonest AS (
    SELECT column_name, stripped AS top_value, count(*) AS top_rows
    FROM cells
    WHERE stripped IS NOT NULL
    GROUP BY column_name, stripped
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY top_rows DESC, top_value) = 1
)
SELECT column_name, count(*) FILTER (is_row AND raw IS NULL) AS null_rows,
       count(*) FILTER (stripped = '') AS blank_rows,
       count(*) FILTER (stripped NOT IN ('', raw)) AS padded_rows,
       count(DISTINCT stripped) AS distinct_values, any_value(top_value) AS top_value,
       coalesce(any_value(top_rows), 0) AS top_rows, max(length(raw)) AS max_length
FROM cells LEFT JOIN commonest USING (column_name)
GROUP BY column_name
