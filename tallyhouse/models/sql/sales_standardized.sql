SELECT
    invoice_id,
    item_id,
    transaction_date,
    revenue::DOUBLE AS revenue,
    vendor_name,
    category_name,
    vendor_key,
    category_key,
    vendor_name_standardized,
    vendor_mapping_match,
    category_name_standardized,
    category_mapping_match,
    category_group,
    spirit_type
FROM fact
