WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, text FROM benchmark
),
worded AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
),
widths AS (SELECT DISTINCT least(len(words), 13) AS width FROM worded WHERE doc_id IS NULL AND len(words) > 0),
phrases AS (
    SELECT doc_id, item_id, width, unnest(range(1, len(words) - width + 2)) AS first,
        unnest(list_transform(range(1, len(words) - width + 2),
            lambda place: array_to_string(words[place:place + width - 1], ' '))) AS phrase
    FROM worded JOIN widths ON doc_id IS NOT NULL OR width = least(len(words), 13)
),
hits AS (
    SELECT found.doc_id, sought.item_id, unnest(range(found.first, found.first + found.width)) AS word
    FROM phrases AS found JOIN phrases AS sought USING (phrase)
    WHERE found.doc_id IS NOT NULL AND sought.doc_id IS NULL
),
totals AS (
    SELECT doc_id, count(DISTINCT word) AS words_hit, count(DISTINCT item_id) AS items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS listed
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(words_hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM worded LEFT JOIN totals USING (doc_id)
WHERE doc_id IS NOT NULL
