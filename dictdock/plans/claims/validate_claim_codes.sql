-- Coded fields that are absent from their lists or not valid on the last day of care.
WITH texts AS (
    SELECT line_id,
           nullif(regexp_replace(COLUMNS(['profil', 'usl_ok', 'vid_mp', 'res_gosp', 'ish_mov', 'date_out']),
                                 '^[\s\pZ\x0B\x1C-\x1F\x85]+|[\s\pZ\x0B\x1C-\x1F\x85]+$', '', 'g'), '')
    FROM claim_services
), fields AS (
    SELECT line_id,
           CASE WHEN date_out ~ '^\d{4}-\d\d-\d\d$' AND date_out >= '0001' THEN TRY_CAST(date_out AS DATE) END AS day,
           unnest(['profil', 'usl_ok', 'vid_mp', 'res_gosp', 'ish_mov']) AS field_name,
           unnest(['v002', 'v006', 'v008', 'v009', 'v012']) AS list_name,
           unnest([profil, usl_ok, vid_mp, res_gosp, ish_mov]) AS code
    FROM texts
), entries AS (
    SELECT list_name,
           nullif(regexp_replace(COLUMNS(['code', 'datebeg', 'dateend']),
                                 '^[\s\pZ\x0B\x1C-\x1F\x85]+|[\s\pZ\x0B\x1C-\x1F\x85]+$', '', 'g'), '')
    FROM code_lists
), spans AS (
    SELECT list_name, code,
           CASE WHEN datebeg ~ '^\d\d\.\d\d\.\d{4}$' THEN try_strptime(datebeg, '%d.%m.%Y') END AS first_day,
           CASE WHEN dateend IS NULL THEN TIMESTAMP '9999-12-31'
                WHEN dateend ~ '^\d\d\.\d\d\.\d{4}$' THEN try_strptime(dateend, '%d.%m.%Y') END AS last_day
    FROM entries
)
SELECT line_id, field_name, f.code,
       CASE WHEN f.code IS NULL THEN 'missing'
            WHEN count(s.code) = 0 THEN 'unknown'
            WHEN day IS NULL THEN 'no_date'
            WHEN count(*) FILTER (day BETWEEN first_day AND last_day) = 0 THEN 'not_valid' END AS problem
FROM fields f LEFT JOIN spans s ON s.list_name = f.list_name AND s.code = f.code
GROUP BY line_id, field_name, f.code, day
HAVING problem IS NOT NULL
