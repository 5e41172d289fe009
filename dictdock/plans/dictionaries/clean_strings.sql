-- Providers without line breaks and runs of white space.
SELECT sender_id, code_lpu, code_ur, ogrn, name_lpu, short_name, adres, level_s, inn, email,
       ot_per_y, ot_per_m, ot_per_n
FROM (
    SELECT sender_id, level_s,
           regexp_replace(regexp_replace(COLUMNS(* EXCLUDE (sender_id, level_s)), '\r\n|\r|\n', ' ', 'g'),
                          '[\s\pZ\x0B\x1C-\x1F\x85]{2,}', ' ', 'g')
    FROM providers
)
