-- Each loose file's table and period, from its name.
WITH files AS (
    SELECT 'xml' AS kind, file_id, file_name, file_name ~ '^[A-Za-z0-9]{4}\d{4}\.[Xx][Mm][Ll]$' AS valid_name
    FROM xml_files
    UNION ALL
    SELECT 'dbf', file_id, file_name, file_name ~ '^[A-Za-z0-9]{3,6}\d{4}\.[Dd][Bb][Ff]$' FROM dbf_files
)
SELECT *,
       CASE WHEN valid_name THEN lower(file_name[1:-9]) END AS table_name,
       CASE WHEN valid_name THEN file_name[-8:-5] END AS file_period
FROM files
