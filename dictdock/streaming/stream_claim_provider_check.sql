-- Each batch's lines by whether the provider release in force lists their provider.
WITH listings AS (
    SELECT sender_id, ot_per_y || ot_per_m AS period,
           dense_rank() OVER (PARTITION BY sender_id
                              ORDER BY [ot_per_y, ot_per_m, lpad(ot_per_n, 3, '0'), ot_per_n]) AS place,
           nullif(regexp_replace(COLUMNS(['code_lpu']),
                                 '^[\s\pZ\x0B\x1C-\x1F\x85]+|[\s\pZ\x0B\x1C-\x1F\x85]+$', '', 'g'), '')
    FROM providers
    WHERE ot_per_y ~ '^\d\d$' AND ot_per_m ~ '^\d\d$' AND ot_per_n ~ '^\d{1,3}$'
), texts AS (
    SELECT sender_id, batch_id, CASE WHEN ot_per ~ '^\d{4}$' THEN ot_per[3:4] || ot_per[1:2] END AS period,
           nullif(regexp_replace(COLUMNS(['code_lpu', 'sum_rub']),
                                 '^[\s\pZ\x0B\x1C-\x1F\x85]+|[\s\pZ\x0B\x1C-\x1F\x85]+$', '', 'g'), '')
    FROM claim_services
), lines AS (
    SELECT sender_id, batch_id, code_lpu,
           CASE WHEN regexp_full_match(sum_rub, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?')
                THEN TRY_CAST(sum_rub AS DECIMAL(10, 2)) END AS amount,
           (SELECT max(place) FROM listings l WHERE l.sender_id = t.sender_id AND l.period <= t.period) AS place
    FROM texts t
)
SELECT sender_id, batch_id,
       count(is_listed) AS listed,
       count(place) - count(is_listed) AS unlisted,
       count(*) - count(place) AS no_release,
       CAST(coalesce(sum(amount) FILTER (place IS NOT NULL AND is_listed IS NULL), 0) AS DECIMAL(20, 2))
           AS unlisted_amount
FROM lines
LEFT JOIN (SELECT DISTINCT sender_id, place, code_lpu, true AS is_listed FROM listings)
USING (sender_id, place, code_lpu)
GROUP BY sender_id, batch_id
