SELECT
    invoice_id, transaction_date, store_id, vendor_name_standardized, category_name_standardized,
    revenue::DOUBLE AS revenue,
    volume_liters_sold::DOUBLE AS volume_liters_sold,
    _dlt_load_id
FROM fact
