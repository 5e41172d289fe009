-- Each billed amount against the tariff release in force.
WITH stamped AS (
    SELECT sender_id, tarif, ot_per_y || ot_per_m AS period, ot_per_y || '-' || ot_per_m || '-' || ot_per_n AS label,
           dense_rank() OVER (PARTITION BY sender_id
                              ORDER BY [ot_per_y, ot_per_m, lpad(ot_per_n, 3, '0'), ot_per_n]) AS place,
           nullif(regexp_replace(COLUMNS(['code_lpu', 'code_usl']),
                                 '^[\s\pZ\x0B\x1C-\x1F\x85]+|[\s\pZ\x0B\x1C-\x1F\x85]+$', '', 'g'), '')
    FROM tariffs
    WHERE ot_per_y ~ '^\d\d$' AND ot_per_m ~ '^\d\d$' AND ot_per_n ~ '^\d{1,3}$'
), releases AS (
    SELECT DISTINCT sender_id, place, period, label FROM stamped
), prices AS (
    SELECT sender_id, code_lpu, code_usl, place, max(tarif) AS price
    FROM stamped
    WHERE code_lpu IS NOT NULL AND code_usl IS NOT NULL AND tarif IS NOT NULL
    GROUP BY ALL
), texts AS (
    SELECT line_id, sender_id, CASE WHEN ot_per ~ '^\d{4}$' THEN ot_per[3:4] || ot_per[1:2] END AS period,
           nullif(regexp_replace(COLUMNS(['code_lpu', 'code_usl', 'kol_usl', 'sum_rub']),
                                 '^[\s\pZ\x0B\x1C-\x1F\x85]+|[\s\pZ\x0B\x1C-\x1F\x85]+$', '', 'g'), '')
    FROM claim_services
), lines AS (
    SELECT line_id, sender_id, code_lpu, code_usl,
           CASE WHEN regexp_full_match(kol_usl, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?')
                THEN TRY_CAST(kol_usl AS DECIMAL(6, 0)) END AS quantity,
           CASE WHEN regexp_full_match(sum_rub, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?')
                THEN TRY_CAST(sum_rub AS DECIMAL(10, 2)) END AS amount,
           (SELECT max(place) FROM releases r WHERE r.sender_id = t.sender_id AND r.period <= t.period) AS place
    FROM texts t
)
SELECT line_id, label AS release_label, price, CAST(price * quantity AS DECIMAL(18, 2)) AS expected, amount,
       CASE WHEN label IS NULL THEN 'no_release'
            WHEN price IS NULL THEN 'no_tariff'
            WHEN expected IS NULL OR amount IS NULL THEN 'unreadable'
            WHEN amount = expected THEN 'match'
            WHEN amount > expected THEN 'over'
            ELSE 'under' END AS verdict
FROM lines
LEFT JOIN releases USING (sender_id, place)
LEFT JOIN prices USING (sender_id, place, code_lpu, code_usl)
