WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS number, is_item, doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id, text FROM documents
        UNION ALL BY NAME
        SELECT true AS is_item, item_id::VARCHAR AS item_id, text FROM benchmark
    )
), words AS (
    SELECT number, is_item, item_id, len(words) AS n_words, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM texts
), windows AS MATERIALIZED (
    SELECT number, is_item, item_id, place, size, string_agg(word, ' ') OVER (
        PARTITION BY number, size ORDER BY place ROWS BETWEEN CURRENT ROW AND size - 1 FOLLOWING
    ) AS phrase
    FROM words JOIN (SELECT DISTINCT least(13, n_words) AS size FROM words WHERE is_item) ON size <= n_words
    WHERE NOT is_item OR size = least(13, n_words)
    QUALIFY place + size - 1 <= n_words
), hits AS (
    SELECT own.number, item.item_id, unnest(range(own.place, own.place + own.size)) AS place
    FROM windows own JOIN windows item USING (phrase)
    WHERE item.is_item AND NOT own.is_item
), totals AS (
    SELECT number, count(DISTINCT place) AS places, list_sort(list_distinct(list(item_id))) AS items
    FROM hits GROUP BY number
)
SELECT doc_id, len(words) AS n_words, coalesce(places, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN totals USING (number)
WHERE NOT is_item
