-- Each loose file's checksum and how many files share it.
SELECT kind, file_id, sha256(content) AS sha256, count(*) OVER (PARTITION BY content) AS copies
FROM (SELECT 'xml' AS kind, * FROM xml_files UNION ALL SELECT 'dbf', * FROM dbf_files)
