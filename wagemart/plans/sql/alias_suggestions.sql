-- DuckDB measures edits in bytes, so the letters of each pair are first mapped to one byte each.
WITH survey_aliases AS (
    SELECT * FROM country_aliases WHERE applies_to = 'survey'
),
known AS (
    SELECT raw_name AS known, country_name
    FROM survey_aliases JOIN listed ON country_name = canonical_name
    UNION ALL
    SELECT country_name, country_name
    FROM listed ANTI JOIN survey_aliases ON raw_name = country_name
),
unmatched AS (
    SELECT spelling, count(*) AS responses
    FROM responses
    WHERE country_name IS NULL AND spelling NOT IN ('', 'Nomadic', 'Kosovo')
    GROUP BY spelling
),
compared AS (
    SELECT spelling, known, country_name,
           regexp_extract_all(lower(spelling || known), '(?s).') AS code_points,
           array_to_string(list_distinct(code_points), '') AS letters,
           array_to_string([chr(i::INTEGER) FOR i IN range(1, length(letters) + 1)], '') AS bytes
    FROM unmatched JOIN known ON abs(length(spelling) - length(known)) <= 2
),
nearest AS (
    SELECT spelling, c.country_name AS suggestion,
           levenshtein(translate(lower(spelling), letters, bytes),
                       translate(lower(known), letters, bytes))::INTEGER AS distance
    FROM compared c
    QUALIFY distance <= 2
        AND row_number() OVER (PARTITION BY spelling ORDER BY distance, suggestion) = 1
)
SELECT * FROM unmatched LEFT JOIN nearest USING (spelling)
