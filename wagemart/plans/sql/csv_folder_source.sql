WITH candidates AS (
    SELECT folder, file_id, file_name, strlen(file_text) AS size_bytes,
           contains(lower(file_name), 'public') AS hinted,
           count(*) OVER (PARTITION BY folder) AS candidates
    FROM source_files
    WHERE ends_with(file_name, '.csv') AND NOT starts_with(file_name, '.')
    QUALIFY row_number() OVER (
        PARTITION BY folder ORDER BY hinted DESC, if(hinted, 0, size_bytes) DESC, file_name) = 1
)
SELECT folder, coalesce(candidates, 0) AS candidates,
       CASE hinted WHEN true THEN 'hint' WHEN false THEN 'size' ELSE 'no_csv' END AS chosen_by,
       file_id, file_name, size_bytes
FROM (SELECT DISTINCT folder FROM source_files) LEFT JOIN candidates USING (folder)
