SELECT
    *,
    CASE
        WHEN canonical_count = 0 THEN 'EMPTY'
        WHEN canonical_count > 1 THEN 'CONFLICT'
        WHEN entry_count > 1 THEN 'REPEATED'
        WHEN line_count = 0 THEN 'UNUSED'
        ELSE 'OK'
    END AS status
FROM (
    SELECT
        'vendor' AS mapping,
        vendor_key AS mapping_key,
        count(*) AS entry_count,
        count(DISTINCT canonical_name) AS canonical_count,
        min(canonical_name) AS canonical_name,
        (SELECT count(*) FROM lines l WHERE l.vendor_key = e.vendor_key) AS line_count
    FROM vendor_entries e
    GROUP BY vendor_key
    UNION ALL
    SELECT
        'category',
        category_key,
        count(*),
        count(DISTINCT canonical_name),
        min(canonical_name),
        (SELECT count(*) FROM lines l WHERE l.category_key = e.category_key)
    FROM category_entries e
    GROUP BY category_key
)
WHERE mapping_key IS NOT NULL
