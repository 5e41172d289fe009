-- Claims totalled over each provider and all that lead up to it.
WITH RECURSIVE listed AS (
    SELECT sender_id,
           nullif(regexp_replace(COLUMNS(['code_lpu', 'code_ur']),
                                 '^[\s\pZ\x0B\x1C-\x1F\x85]+|[\s\pZ\x0B\x1C-\x1F\x85]+$', '', 'g'), '')
    FROM providers
    WHERE ot_per_y ~ '^\d\d$' AND ot_per_m ~ '^\d\d$' AND ot_per_n ~ '^\d{1,3}$'
    QUALIFY rank() OVER (PARTITION BY sender_id
                         ORDER BY [ot_per_y, ot_per_m, lpad(ot_per_n, 3, '0'), ot_per_n] DESC) = 1
), nodes AS (
    SELECT c.sender_id, c.code_lpu, min(p.code_lpu) AS parent_code
    FROM listed c
    LEFT JOIN listed p ON p.sender_id = c.sender_id AND p.code_lpu = c.code_ur AND p.code_lpu <> c.code_lpu
    WHERE c.code_lpu IS NOT NULL
    GROUP BY ALL
), reach AS (
    SELECT sender_id, code_lpu AS member, code_lpu FROM nodes
    UNION
    SELECT sender_id, member, parent_code
    FROM reach JOIN nodes USING (sender_id, code_lpu) WHERE parent_code IS NOT NULL
), texts AS (
    SELECT line_id, sender_id,
           nullif(regexp_replace(COLUMNS(['code_lpu', 'sum_rub']),
                                 '^[\s\pZ\x0B\x1C-\x1F\x85]+|[\s\pZ\x0B\x1C-\x1F\x85]+$', '', 'g'), '')
    FROM claim_services
), lines AS (
    SELECT line_id, sender_id, code_lpu AS member,
           CASE WHEN regexp_full_match(sum_rub, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?')
                THEN TRY_CAST(sum_rub AS DECIMAL(10, 2)) END AS amount
    FROM texts
)
SELECT sender_id, code_lpu, parent_code,
       count(DISTINCT member) AS members,
       count(line_id) FILTER (member = code_lpu) AS own_lines,
       count(line_id) AS group_lines,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(20, 2)) AS group_amount
FROM nodes JOIN reach USING (sender_id, code_lpu) LEFT JOIN lines USING (sender_id, member)
GROUP BY sender_id, code_lpu, parent_code
