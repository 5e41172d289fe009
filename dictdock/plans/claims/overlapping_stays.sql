-- Inpatient stays that share a night with another stay of the same policy.
WITH lines AS (
    SELECT line_id, batch_id, sender_id,
           nullif(regexp_replace(COLUMNS(['perscode', 'code_lpu', 'usl_ok', 'date_in', 'date_out']),
                                 '^[\s\pZ\x0B\x1C-\x1F\x85]+|[\s\pZ\x0B\x1C-\x1F\x85]+$', '', 'g'), '')
    FROM claim_services
), patient_rows AS (
    SELECT row_id, batch_id, regexp_replace(enp, '\D', '', 'g') AS policy,
           nullif(regexp_replace(COLUMNS(['perscode']),
                                 '^[\s\pZ\x0B\x1C-\x1F\x85]+|[\s\pZ\x0B\x1C-\x1F\x85]+$', '', 'g'), '')
    FROM claim_patients
), patients AS (
    SELECT * FROM patient_rows QUALIFY row_id = max(row_id) OVER (PARTITION BY batch_id, perscode)
), stays AS (
    SELECT line_id, sender_id, code_lpu, policy,
           CASE WHEN date_in ~ '^\d{4}-\d\d-\d\d$' AND date_in >= '0001' THEN TRY_CAST(date_in AS DATE) END AS admitted,
           CASE WHEN date_out ~ '^\d{4}-\d\d-\d\d$' AND date_out >= '0001'
                THEN TRY_CAST(date_out AS DATE) END AS discharged
    FROM lines JOIN patients USING (batch_id, perscode)
    WHERE usl_ok = '1' AND regexp_matches(policy, '[1-9]') AND admitted < discharged
)
SELECT a.line_id, count(*) AS n_overlaps,
       count(*) FILTER (a.sender_id <> b.sender_id OR a.code_lpu IS DISTINCT FROM b.code_lpu) AS n_elsewhere,
       min(b.line_id) AS first_other_line_id
FROM stays a
JOIN stays b
  ON a.policy = b.policy AND a.line_id <> b.line_id AND a.admitted < b.discharged AND b.admitted < a.discharged
GROUP BY a.line_id
