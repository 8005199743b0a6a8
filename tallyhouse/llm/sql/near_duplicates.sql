WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[place:place + 4], ' ') FOR place IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM words WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS size FROM words LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT one.doc_id, other.doc_id AS other_id, count(*) AS shared
    FROM shingles AS one JOIN shingles AS other USING (shingle)
    WHERE one.doc_id != other.doc_id GROUP BY ALL
), links AS MATERIALIZED (
    SELECT shared.doc_id, other_id
    FROM shared JOIN sizes AS one USING (doc_id) JOIN sizes AS other ON other.doc_id = other_id
    WHERE 100 * shared >= 80 * (one.size + other.size - shared)
), reachable AS (
    SELECT doc_id, doc_id AS other_id FROM sizes
    UNION
    SELECT reachable.doc_id, links.other_id FROM reachable JOIN links ON links.doc_id = reachable.other_id
)
SELECT doc_id, size AS n_shingles, min(other_id) AS component_id
FROM sizes JOIN reachable USING (doc_id) GROUP BY ALL
