-- Each item's runs of consecutive releases at one price.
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
), runs AS (
    SELECT sender_id, code_lpu, code_usl, price, min(place) AS first_place, count(*) AS releases
    FROM (
        SELECT *, place - row_number() OVER (PARTITION BY sender_id, code_lpu, code_usl, price ORDER BY place) AS run
        FROM prices
    )
    GROUP BY sender_id, code_lpu, code_usl, price, run
)
SELECT r.sender_id, code_lpu, code_usl,
       CAST(row_number() OVER (PARTITION BY r.sender_id, code_lpu, code_usl ORDER BY first_place) AS INT) AS version,
       price, opening.label AS valid_from, closing.label AS valid_until, r.releases
FROM runs r
JOIN releases opening ON opening.sender_id = r.sender_id AND opening.place = r.first_place
LEFT JOIN releases closing ON closing.sender_id = r.sender_id AND closing.place = r.first_place + r.releases
