-- The latest submission of each batch name, and what it replaced.
WITH texts AS (
    SELECT sender_id, batch_name, batch_id, received_at,
           nullif(regexp_replace(COLUMNS(['sum_rub']),
                                 '^[\s\pZ\x0B\x1C-\x1F\x85]+|[\s\pZ\x0B\x1C-\x1F\x85]+$', '', 'g'), '')
    FROM claim_services
), lines AS (
    SELECT *,
           CASE WHEN regexp_full_match(sum_rub, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?')
                THEN TRY_CAST(sum_rub AS DECIMAL(10, 2)) END AS billed
    FROM texts
), submissions AS (
    SELECT sender_id, batch_name, batch_id, count(*) AS n_lines,
           CAST(coalesce(sum(billed), 0) AS DECIMAL(20, 2)) AS amount, max(received_at) AS submitted_at
    FROM lines
    GROUP BY ALL
)
SELECT * EXCLUDE (submitted_at),
       count(*) OVER batch - 1 AS replaced_batches,
       CAST(sum(n_lines) OVER batch - n_lines AS BIGINT) AS replaced_lines
FROM submissions
WINDOW batch AS (PARTITION BY sender_id, batch_name)
QUALIFY row_number() OVER (batch ORDER BY submitted_at DESC, batch_id DESC) = 1
