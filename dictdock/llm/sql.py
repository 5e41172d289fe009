"""DuckDB reference implementations of selected queries. They are far too slow for a production-scale corpus."""

NEAR_DUPLICATE_CLASSES = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(w) AS word, unnest(range(len(w))) AS place, len(w) AS n_words FROM words
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM numbered QUALIFY place <= greatest(n_words - 5, 0)
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
    FROM shingles x JOIN shingles y ON x.shingle = y.shingle AND x.doc_id <> y.doc_id GROUP BY ALL
), links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 75 * (x.n + y.n - shared)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

FILTER_INTERACTIONS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS w
    FROM documents
), judged AS (
    SELECT part,
        concat(
            CASE WHEN len(w) < 50 THEN 'A' END,
            CASE WHEN 100 * len(list_distinct(w)) < 65 * len(w) THEN 'B' END,
            CASE WHEN 100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body) THEN 'C' END,
            CASE WHEN regexp_matches(body, '[#$%&*|]') THEN 'D' END,
            CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY body) THEN 'E' END) AS failed,
        doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
        doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS harmful
    FROM texts
), letters(x) AS (
    VALUES ('A'), ('B'), ('C'), ('D'), ('E')
), steps AS (
    SELECT a.x || b.x || c.x || d.x || e.x AS filter_order, unnest([1, 2, 3, 4, 5]) AS step
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
), walked AS (
    SELECT *, filter_order[step] AS letter,
        coalesce(list_min([i FOR i IN [1, 2, 3, 4, 5] IF contains(failed, filter_order[i])]), 6) AS removed_at
    FROM judged, steps
), counted AS (
    SELECT part, filter_order, step, letter,
        count(*) FILTER (removed_at > step) AS kept,
        count(*) FILTER (removed_at = step) AS removed,
        count(*) FILTER (removed_at < step AND contains(failed, letter)) AS redundant,
        count(*) FILTER (failed = letter) AS unique_fails,
        count(*) FILTER (removed_at = step AND good) AS good_lost,
        count(*) FILTER (removed_at = step AND harmful) AS toxic_lost
    FROM walked GROUP BY ALL
)
SELECT * EXCLUDE letter, CAST(sum(removed) OVER (PARTITION BY part, letter) AS BIGINT) AS shapley FROM counted
"""
