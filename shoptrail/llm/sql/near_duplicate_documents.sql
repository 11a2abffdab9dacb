WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS number, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), words AS (
    SELECT number, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), shingles AS MATERIALIZED (
    SELECT DISTINCT number, string_agg(word, ' ') OVER (
        PARTITION BY number ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS shingle
    FROM words
    QUALIFY place = 1 OR place + 4 <= n_words
), sizes AS MATERIALIZED (
    SELECT number, count(*) AS size FROM shingles GROUP BY number
), overlap AS (
    SELECT one.number AS a, other.number AS b, count(*) AS common
    FROM shingles one JOIN shingles other USING (shingle)
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a, b FROM overlap JOIN sizes one ON one.number = a JOIN sizes other ON other.number = b
    WHERE 100 * common >= 75 * (one.size + other.size - common)
), reached(number, reached_id) AS (
    SELECT number, doc_id FROM texts
    UNION
    SELECT b, reached_id FROM reached JOIN links ON a = number
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, doc_id IS NOT DISTINCT FROM component_id AS kept
FROM texts
JOIN (SELECT number, min(reached_id) AS component_id FROM reached GROUP BY number) USING (number)
LEFT JOIN sizes USING (number)
