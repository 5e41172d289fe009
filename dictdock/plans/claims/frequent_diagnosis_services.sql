-- Pairs of diagnosis and service on at least one line in 500.
WITH lines AS (
    SELECT line_id,
           nullif(regexp_replace(COLUMNS(['mkb1', 'code_usl']),
                                 '^[\s\pZ\x0B\x1C-\x1F\x85]+|[\s\pZ\x0B\x1C-\x1F\x85]+$', '', 'g'), '')
    FROM claim_services
)
SELECT upper(mkb1) AS diagnosis, code_usl, count(*) AS lines_estimate,
       CAST(sum(count(*)) OVER () AS BIGINT) AS total_lines
FROM lines
WHERE mkb1 IS NOT NULL AND code_usl IS NOT NULL
GROUP BY upper(mkb1), code_usl
QUALIFY lines_estimate * 500 >= total_lines
