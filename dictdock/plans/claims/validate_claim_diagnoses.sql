-- Lines whose main diagnosis is unknown or does not fit the patient.
WITH lines AS (
    SELECT line_id, batch_id,
           nullif(regexp_replace(COLUMNS(['perscode', 'mkb1', 'date_in']),
                                 '^[\s\pZ\x0B\x1C-\x1F\x85]+|[\s\pZ\x0B\x1C-\x1F\x85]+$', '', 'g'), '')
    FROM claim_services
), patient_rows AS (
    SELECT row_id, batch_id,
           nullif(regexp_replace(COLUMNS(['perscode', 'sex', 'birthday']),
                                 '^[\s\pZ\x0B\x1C-\x1F\x85]+|[\s\pZ\x0B\x1C-\x1F\x85]+$', '', 'g'), '')
    FROM claim_patients
), patients AS (
    SELECT * FROM patient_rows QUALIFY row_id = max(row_id) OVER (PARTITION BY batch_id, perscode)
), rules AS (
    SELECT vozr_in, vozr_out,
           nullif(regexp_replace(COLUMNS(['mkb', 'sex']),
                                 '^[\s\pZ\x0B\x1C-\x1F\x85]+|[\s\pZ\x0B\x1C-\x1F\x85]+$', '', 'g'), '')
    FROM diagnoses
), treated AS (
    SELECT line_id, upper(mkb1) AS diagnosis, row_id, sex,
           CASE WHEN date_in ~ '^\d{4}-\d\d-\d\d$' AND date_in >= '0001' THEN TRY_CAST(date_in AS DATE) END AS day,
           CASE WHEN birthday ~ '^\d{4}-\d\d-\d\d$' AND birthday >= '0001' THEN TRY_CAST(birthday AS DATE) END AS born,
           CASE WHEN born <= day
                THEN CAST(year(day) - year(born) - CAST(date_in[6:] < birthday[6:] AS INT) AS INT) END AS age
    FROM lines LEFT JOIN patients USING (batch_id, perscode)
), compared AS (
    SELECT t.*, mkb,
           coalesce(t.sex IN ('1', '2') AND r.sex IN ('1', '2') AND t.sex <> r.sex, false) AS wrong_sex,
           coalesce(age < vozr_in OR age > vozr_out, false) AS wrong_age
    FROM treated t LEFT JOIN rules r ON upper(r.mkb) = t.diagnosis
)
SELECT line_id, diagnosis, age,
       CASE WHEN count(mkb) = 0 THEN 'unknown_diagnosis'
            WHEN row_id IS NULL THEN 'no_patient'
            WHEN bool_and(wrong_sex) THEN 'sex'
            WHEN bool_and(wrong_sex OR wrong_age) THEN 'age' END AS problem
FROM compared
GROUP BY line_id, diagnosis, age, row_id
HAVING problem IS NOT NULL
