-- The distinct rows of each sender's last release.
SELECT DISTINCT sender_id, ot_per_y || '-' || ot_per_m || '-' || ot_per_n AS release_label,
       code_lpu, code_ur, ogrn, name_lpu, short_name, adres, level_s, inn, email
FROM providers
WHERE ot_per_y ~ '^\d\d$' AND ot_per_m ~ '^\d\d$' AND ot_per_n ~ '^\d{1,3}$'
QUALIFY rank() OVER (PARTITION BY sender_id ORDER BY [ot_per_y, ot_per_m, lpad(ot_per_n, 3, '0'), ot_per_n] DESC) = 1
