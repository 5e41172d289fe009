-- Items that one release lists more than once.
WITH stamped AS (
    SELECT sender_id, tarif, ot_per_y || '-' || ot_per_m || '-' || ot_per_n AS release_label,
           nullif(regexp_replace(COLUMNS(['code_lpu', 'code_usl']),
                                 '^[\s\pZ\x0B\x1C-\x1F\x85]+|[\s\pZ\x0B\x1C-\x1F\x85]+$', '', 'g'), '')
    FROM tariffs
    WHERE ot_per_y ~ '^\d\d$' AND ot_per_m ~ '^\d\d$' AND ot_per_n ~ '^\d{1,3}$'
)
SELECT sender_id, release_label, code_lpu, code_usl, count(*) AS n_rows, count(DISTINCT tarif) AS n_prices,
       min(tarif) AS lowest, max(tarif) AS highest, CASE WHEN n_prices > 1 THEN 'conflict' ELSE 'repeat' END AS verdict
FROM stamped
WHERE code_lpu IS NOT NULL AND code_usl IS NOT NULL
GROUP BY sender_id, release_label, code_lpu, code_usl
HAVING count(*) > 1
