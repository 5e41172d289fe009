-- Claim costs by year, setting and diagnosis class, with subtotals.
WITH texts AS (
    SELECT sender_id,
           nullif(regexp_replace(COLUMNS(['code_lpu', 'usl_ok', 'mkb1', 'date_out', 'sum_rub']),
                                 '^[\s\pZ\x0B\x1C-\x1F\x85]+|[\s\pZ\x0B\x1C-\x1F\x85]+$', '', 'g'), '')
    FROM claim_services
), entries AS (
    SELECT
           nullif(regexp_replace(COLUMNS(['mkb', 'klass']),
                                 '^[\s\pZ\x0B\x1C-\x1F\x85]+|[\s\pZ\x0B\x1C-\x1F\x85]+$', '', 'g'), '')
    FROM diagnoses
), lines AS (
    SELECT CASE WHEN date_out ~ '^\d{4}-\d\d-\d\d$' AND date_out >= '0001' THEN TRY_CAST(date_out AS DATE) END AS day,
           CASE WHEN day IS NULL THEN 'unknown' ELSE date_out[1:4] END AS service_year,
           coalesce(usl_ok, 'unknown') AS setting,
           coalesce((SELECT min(klass) FROM entries WHERE upper(mkb) = upper(mkb1)), 'unknown') AS klass,
           CASE WHEN regexp_full_match(sum_rub, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?')
                THEN TRY_CAST(sum_rub AS DECIMAL(10, 2)) END AS amount,
           sender_id || '/' || code_lpu AS provider
    FROM texts
)
SELECT CAST(3 - grouping(l.service_year) - grouping(l.setting) - grouping(l.klass) AS INT) AS level,
       coalesce(l.service_year, 'all') AS service_year,
       coalesce(l.setting, 'all') AS setting,
       coalesce(l.klass, 'all') AS klass,
       count(*) AS n_lines,
       CAST(coalesce(sum(l.amount), 0) AS DECIMAL(20, 2)) AS amount,
       count(DISTINCT provider) AS n_providers
FROM lines l
GROUP BY ROLLUP (l.service_year, l.setting, l.klass)
