-- Every package with the period and update in its name.
WITH named AS (
    SELECT *, regexp_full_match(file_name, '[Nn][Ss][Ii]\d{5,7}\.[Zz][Ii][Pp]') AS valid_name FROM packages
)
SELECT delivery_id, file_name, valid_name,
       CASE WHEN valid_name THEN file_name[4:7] END AS nsi_ot_per,
       CASE WHEN valid_name THEN file_name[6:7] END AS ot_per_y,
       CASE WHEN valid_name THEN file_name[4:5] END AS ot_per_m,
       CASE WHEN valid_name THEN file_name[8:-5] END AS nsi_number,
       octet_length(content) AS size_bytes
FROM named
