WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS number, doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT number, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS MATERIALIZED (
    SELECT *, if(place + 34 <= n_words, string_agg(word, ' ') OVER (
        PARTITION BY number ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING
    ), NULL) AS phrase
    FROM words
), judged AS (
    SELECT number, place, word, bool_or(coalesce(occurrences, 0) > 1) OVER (
        PARTITION BY number ORDER BY place ROWS 34 PRECEDING
    ) AS removed
    FROM windows LEFT JOIN (SELECT phrase, count(*) AS occurrences FROM windows GROUP BY phrase) USING (phrase)
), totals AS (
    SELECT number, count(*) FILTER (removed) AS gone, string_agg(word, ' ' ORDER BY place) FILTER (NOT removed) AS kept
    FROM judged GROUP BY number
)
SELECT doc_id, len(words) AS n_words, coalesce(gone, 0) AS n_removed, sha256(coalesce(kept, '')) AS kept_sha256
FROM texts LEFT JOIN totals USING (number)
