SELECT
    store_id,
    test_name,
    total_transactions,
    total_revenue::DOUBLE AS total_revenue,
    total_bottles_sold,
    total_volume_liters::DOUBLE AS total_volume_liters
FROM store_failures
