-- The items that each release adds, removes or reprices.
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
), compared AS (
    SELECT *
    FROM (SELECT sender_id, code_lpu, code_usl, place + 1 AS place, price AS old_price FROM prices)
    FULL JOIN (SELECT sender_id, code_lpu, code_usl, place, price AS new_price FROM prices)
    USING (sender_id, code_lpu, code_usl, place)
)
SELECT c.sender_id, later.label AS release_label, code_lpu, code_usl, earlier.label AS previous_label,
       CASE WHEN old_price IS NULL THEN 'added' WHEN new_price IS NULL THEN 'removed' ELSE 'repriced' END AS change,
       old_price, new_price
FROM compared c
JOIN releases later ON later.sender_id = c.sender_id AND later.place = c.place
JOIN releases earlier ON earlier.sender_id = c.sender_id AND earlier.place = c.place - 1
WHERE old_price IS DISTINCT FROM new_price
