-- Lines that bill a service again, with the line that billed it first.
WITH texts AS (
    SELECT line_id, batch_id, sender_id, received_at,
           nullif(regexp_replace(COLUMNS(['code_lpu', 'perscode', 'code_usl', 'date_in', 'date_out', 'sum_rub']),
                                 '^[\s\pZ\x0B\x1C-\x1F\x85]+|[\s\pZ\x0B\x1C-\x1F\x85]+$', '', 'g'), '')
    FROM claim_services
), lines AS (
    SELECT *,
           CASE WHEN date_in ~ '^\d{4}-\d\d-\d\d$' AND date_in >= '0001'
                THEN TRY_CAST(date_in AS DATE) END AS first_day,
           CASE WHEN date_out ~ '^\d{4}-\d\d-\d\d$' AND date_out >= '0001'
                THEN TRY_CAST(date_out AS DATE) END AS last_day
    FROM texts
)
SELECT line_id, first_value(line_id) OVER service AS original_line_id,
       batch_id = first_value(batch_id) OVER service AS same_batch,
       CASE WHEN regexp_full_match(sum_rub, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?')
            THEN TRY_CAST(sum_rub AS DECIMAL(10, 2)) END AS amount
FROM lines
WHERE COLUMNS(['code_lpu', 'perscode', 'code_usl', 'first_day', 'last_day']) IS NOT NULL
WINDOW service AS (PARTITION BY sender_id, code_lpu, perscode, code_usl, first_day, last_day
                   ORDER BY received_at, line_id)
QUALIFY line_id <> original_line_id
