WITH words AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM words WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, width, unnest(range(1, len(words) - width + 2)) AS place, unnest([
        array_to_string(words[start:start + width - 1], ' ') FOR start IN range(1, len(words) - width + 2)]) AS passage
    FROM words, widths WHERE NOT is_item OR width = least(len(words), 10)
), hits AS (
    SELECT document.id, item.id::VARCHAR AS item_id, unnest(range(document.place, document.place + item.width)) AS place
    FROM windows AS document JOIN windows AS item USING (passage)
    WHERE item.is_item AND NOT document.is_item
)
SELECT id AS doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM (SELECT id, len(words) AS n_words FROM words WHERE NOT is_item) LEFT JOIN hits USING (id)
GROUP BY id, n_words
