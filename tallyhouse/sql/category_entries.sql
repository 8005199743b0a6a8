SELECT
    upper(trim(regexp_replace(raw_category_name, '\s+', ' ', 'g'), ' ')) AS category_key,
    trim(canonical_category, E' \t\n\f\r') AS canonical_name,
    trim(category_group, E' \t\n\f\r') AS category_group,
    trim(spirit_type, E' \t\n\f\r') AS spirit_type
FROM category_mapping
