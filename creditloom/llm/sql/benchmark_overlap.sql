WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), starts AS (
    SELECT *, unnest(range(1, len(words) + 1)) AS place FROM texts
), item_windows AS (
    SELECT id AS item_id, least(len(words), 13) AS width, array_to_string(words[place:place + 12], ' ') AS phrase
    FROM starts
    WHERE is_item AND place <= greatest(len(words) - 12, 1)
), document_windows AS (
    SELECT id AS doc_id, place, width, array_to_string(words[place:place + width - 1], ' ') AS phrase
    FROM starts JOIN (SELECT DISTINCT width FROM item_windows) ON place + width - 1 <= len(words)
    WHERE NOT is_item
), hits AS (
    SELECT doc_id, count(DISTINCT word_no) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (
        SELECT doc_id, item_id, unnest(range(place, place + width)) AS word_no
        FROM document_windows JOIN item_windows USING (width, phrase)
    )
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits ON id = hits.doc_id
WHERE NOT is_item
