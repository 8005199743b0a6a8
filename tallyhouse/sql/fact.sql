-- The core lines with standardized names.
SELECT
    *,
    coalesce(vendor_mapping_match, vendor_name) AS vendor_name_standardized,
    coalesce(category_mapping_match, category_name) AS category_name_standardized,
    coalesce(mapped_group, 'OTHER') AS category_group,
    coalesce(mapped_type, 'OTHER') AS spirit_type
FROM core
LEFT JOIN vendor_lookup USING (vendor_key)
LEFT JOIN category_lookup USING (category_key)
