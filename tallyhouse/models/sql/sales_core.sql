SELECT
    invoice_id, store_id, vendor_id, item_id, transaction_date, city, county, store_name, category_name, vendor_name,
    item_description, transaction_type,
    transaction_type = 'RETURN' AS is_return,
    pack_size,
    bottle_volume_ml::DOUBLE AS bottle_volume_ml,
    state_bottle_cost::DOUBLE AS state_bottle_cost,
    state_bottle_retail::DOUBLE AS state_bottle_retail,
    bottles_sold,
    revenue::DOUBLE AS revenue,
    volume_liters_sold::DOUBLE AS volume_liters_sold,
    volume_gallons_sold::DOUBLE AS volume_gallons_sold
FROM core
