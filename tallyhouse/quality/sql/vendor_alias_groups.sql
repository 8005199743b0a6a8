WITH RECURSIVE spellings AS (
    SELECT vendor_key, count(*) AS line_count FROM lines WHERE vendor_key <> '' GROUP BY vendor_key
), bonds AS (
    SELECT vendor_key, 'number ' || vendor_id AS shared FROM lines WHERE vendor_key <> '' AND vendor_id <> ''
    UNION SELECT vendor_key, 'name ' || canonical_name
    FROM vendor_entries
    JOIN spellings USING (vendor_key)
    WHERE canonical_name <> ''
), reached(vendor_key, other_key) AS (
    SELECT vendor_key, vendor_key FROM spellings
    UNION
    SELECT r.vendor_key, b.vendor_key
    FROM reached r
    JOIN bonds a ON a.vendor_key = r.other_key
    JOIN bonds b ON b.shared = a.shared
)
SELECT vendor_key, min(other_key) AS group_name, count(*) AS group_size, line_count
FROM reached
JOIN spellings USING (vendor_key)
GROUP BY vendor_key, line_count
