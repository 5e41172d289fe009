-- Whether each release changed a dictionary's set of checksums.
WITH editions AS (
    SELECT sender_id, basename, nsi_ot_per, nsi_number, list_sort(list(DISTINCT sha256)) AS content,
           row_number() OVER (PARTITION BY sender_id, basename
                              ORDER BY nsi_ot_per[3:4], nsi_ot_per[1:2], CAST(nsi_number AS INT), nsi_number) AS place
    FROM manifest_store
    WHERE nsi_ot_per ~ '^\d{4}$' AND nsi_number ~ '^\d{1,3}$'
    GROUP BY sender_id, basename, nsi_ot_per, nsi_number
), judged AS (
    SELECT *,
           CASE WHEN place = 1 THEN 'first'
                WHEN content = lag(content) OVER (PARTITION BY sender_id, basename ORDER BY place) THEN 'unchanged'
                WHEN place > min(place) OVER (PARTITION BY sender_id, basename, content) THEN 'reverted'
                ELSE 'changed' END AS state
    FROM editions
)
SELECT e.sender_id, e.basename, e.nsi_ot_per, e.nsi_number, e.state,
       arg_max(c.nsi_ot_per[3:4] || '-' || c.nsi_ot_per[1:2] || '-' || c.nsi_number, c.place) AS same_since
FROM judged e
JOIN judged c ON c.sender_id = e.sender_id AND c.basename = e.basename AND c.place <= e.place AND c.state <> 'unchanged'
GROUP BY ALL
