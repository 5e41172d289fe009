-- Files, bytes, misnamed and empty files per inbox and UTC day.
WITH arrivals AS (
    SELECT 'zip' AS kind, arrived_at, content, file_name ~ '^[Nn][Ss][Ii]\d{5,7}\.[Zz][Ii][Pp]$' AS valid_name
    FROM packages
    UNION ALL
    SELECT 'xml', arrived_at, content, file_name ~ '^[A-Za-z0-9]{4}\d{4}\.[Xx][Mm][Ll]$' FROM xml_files
    UNION ALL
    SELECT 'dbf', arrived_at, content, file_name ~ '^[A-Za-z0-9]{3,6}\d{4}\.[Dd][Bb][Ff]$' FROM dbf_files
)
SELECT kind, CAST(make_timestamp(epoch_us(arrived_at)) AS DATE) AS arrival_day,
       count(*) AS files,
       CAST(sum(octet_length(content)) AS BIGINT) AS total_bytes,
       max(octet_length(content)) AS largest_bytes,
       count(*) FILTER (NOT valid_name) AS misnamed,
       count(*) FILTER (octet_length(content) = 0) AS empty_files
FROM arrivals
GROUP BY ALL
