-- Each sender's loose files, cut into bursts at pauses of more than 30 minutes.
WITH files AS (
    SELECT 'xml' AS kind, * FROM xml_files UNION ALL SELECT 'dbf', * FROM dbf_files
), paused AS (
    SELECT *, epoch_us(arrived_at) - lag(epoch_us(arrived_at)) OVER (PARTITION BY sender_id
                                                                     ORDER BY arrived_at) AS pause
    FROM files
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY sender_id
                                                         ORDER BY arrived_at) AS burst
    FROM paused
)
SELECT sender_id, min(arrived_at) AS started_at, max(arrived_at) AS ended_at,
       count(*) FILTER (kind = 'xml') AS n_xml,
       count(*) FILTER (kind = 'dbf') AS n_dbf,
       CAST(sum(octet_length(content)) AS BIGINT) AS total_bytes
FROM numbered
GROUP BY sender_id, burst
