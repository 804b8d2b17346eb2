WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
), spelled AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM spelled WHERE side = 'item' AND len(words) > 0
), runs AS (
    SELECT side, id, width, unnest(range(1, len(words) - width + 2)) AS place,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM spelled, widths
    WHERE side = 'document' OR width = least(len(words), 10)
), hits AS (
    SELECT d.id, i.id::VARCHAR AS item_id, unnest(range(d.place, d.place + d.width)) AS word
    FROM runs d JOIN runs i ON d.passage = i.passage AND d.side = 'document' AND i.side = 'item'
), totals AS (
    SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, totals.n_hit IS NOT NULL AS contaminated
FROM spelled LEFT JOIN totals USING (id)
WHERE side = 'document'
