-- Every provider ever listed, with the details of its last listing.
WITH listings AS (
    SELECT sender_id, name_lpu, adres, level_s, ot_per_y || '-' || ot_per_m || '-' || ot_per_n AS label,
           dense_rank() OVER (PARTITION BY sender_id
                              ORDER BY [ot_per_y, ot_per_m, lpad(ot_per_n, 3, '0'), ot_per_n] DESC) AS age,
           nullif(regexp_replace(COLUMNS(['code_lpu']),
                                 '^[\s\pZ\x0B\x1C-\x1F\x85]+|[\s\pZ\x0B\x1C-\x1F\x85]+$', '', 'g'), '')
    FROM providers
    WHERE ot_per_y ~ '^\d\d$' AND ot_per_m ~ '^\d\d$' AND ot_per_n ~ '^\d{1,3}$'
)
SELECT sender_id, code_lpu, name_lpu, adres, level_s,
       arg_max(label, age) OVER provider AS first_release,
       label AS last_release,
       count(DISTINCT label) OVER provider AS releases,
       age = 1 AS active
FROM listings
WHERE code_lpu IS NOT NULL
WINDOW provider AS (PARTITION BY sender_id, code_lpu)
QUALIFY row_number() OVER (provider ORDER BY age, name_lpu DESC NULLS LAST, adres DESC NULLS LAST,
                                             level_s DESC NULLS LAST) = 1
