SELECT
    category_key,
    min(canonical_name) AS category_mapping_match,
    min(category_group) AS mapped_group,
    min(spirit_type) AS mapped_type
FROM category_entries
GROUP BY category_key
