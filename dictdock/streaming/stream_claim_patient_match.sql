-- Each line's patient rows that were received within 24 hours of it.
WITH lines AS (
    SELECT line_id, batch_id, epoch_us(received_at) AS micros,
           nullif(regexp_replace(COLUMNS(['perscode']),
                                 '^[\s\pZ\x0B\x1C-\x1F\x85]+|[\s\pZ\x0B\x1C-\x1F\x85]+$', '', 'g'), '')
    FROM claim_services
), patients AS (
    SELECT row_id, batch_id, epoch_us(received_at) AS micros,
           nullif(regexp_replace(COLUMNS(['perscode']),
                                 '^[\s\pZ\x0B\x1C-\x1F\x85]+|[\s\pZ\x0B\x1C-\x1F\x85]+$', '', 'g'), '')
    FROM claim_patients
)
SELECT line_id, count(p.row_id) AS matches, max(p.row_id) AS row_id,
       arg_max((p.micros - l.micros) // 1000000, p.row_id) AS lag_seconds
FROM lines l
LEFT JOIN patients p ON p.batch_id = l.batch_id AND p.perscode = l.perscode AND abs(p.micros - l.micros) <= 86400000000
GROUP BY line_id
