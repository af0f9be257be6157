WITH worded AS (
    SELECT * EXCLUDE (text), regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT row_number() OVER () AS doc, doc_id, text FROM documents
        UNION ALL BY NAME SELECT item_id::VARCHAR AS item_id, text FROM benchmark
    )
), windows AS (
    SELECT item_id, words[start:start + 9] AS phrase
    FROM worded, unnest(range(1, greatest(len(words) - 8, 2))) AS starts(start) WHERE doc IS NULL AND len(words) > 0
), occurrences AS (
    SELECT doc, start, width, words[start:start + width - 1] AS phrase
    FROM worded, (SELECT DISTINCT len(phrase) AS width FROM windows),
        unnest(range(1, len(words) - width + 2)) AS starts(start)
    WHERE doc IS NOT NULL
), hits AS (
    SELECT doc, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM occurrences JOIN windows USING (phrase), unnest(range(start, start + width)) AS places(place) GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, hits.doc IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits ON hits.doc = worded.doc WHERE worded.doc IS NOT NULL
