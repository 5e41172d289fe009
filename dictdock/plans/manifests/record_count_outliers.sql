-- Releases in which a dictionary has under half or over twice its median size.
WITH sizes AS (
    SELECT sender_id, basename, nsi_ot_per, nsi_number, max(records_read) AS records
    FROM manifest_store
    WHERE nsi_ot_per ~ '^\d{4}$' AND nsi_number ~ '^\d{1,3}$' AND records_read >= 0
    GROUP BY ALL
), medians AS (
    SELECT sender_id, basename, median(CAST(records AS DOUBLE)) AS usual FROM sizes GROUP BY ALL HAVING count(*) >= 4
)
SELECT sizes.*, usual, CASE WHEN records < usual / 2 THEN 'low' ELSE 'high' END AS direction
FROM sizes JOIN medians USING (sender_id, basename)
WHERE records < usual / 2 OR records > usual * 2
