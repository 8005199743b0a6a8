SELECT
    upper(trim(regexp_replace(raw_vendor_name, '\s+', ' ', 'g'), ' ')) AS vendor_key,
    trim(canonical_vendor_name, E' \t\n\f\r') AS canonical_name
FROM vendor_mapping
