SELECT
    slice_id,
    count(invoice_id) AS line_count,
    count(DISTINCT store_id) AS store_count,
    coalesce(sum(revenue), 0)::DOUBLE AS total_revenue,
    coalesce(sum(volume_liters_sold), 0)::DOUBLE AS total_volume_liters
FROM dashboard_slices
LEFT JOIN fact
    ON transaction_date BETWEEN coalesce(date_from, DATE '0001-01-01') AND coalesce(date_to, DATE '9999-12-31')
    AND (coalesce(len(category_names), 0) = 0 OR list_contains(category_names, category_name_standardized))
    AND (coalesce(len(vendor_names), 0) = 0 OR list_contains(vendor_names, vendor_name_standardized))
GROUP BY slice_id
