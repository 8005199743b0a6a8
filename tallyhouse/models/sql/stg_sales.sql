SELECT
    invoice_id, store_id, vendor_id, item_id, transaction_date, store_name, city, county, category_name, vendor_name,
    item_description, pack_size,
    bottle_volume_ml::DOUBLE AS bottle_volume_ml,
    state_bottle_cost::DOUBLE AS state_bottle_cost,
    state_bottle_retail::DOUBLE AS state_bottle_retail,
    bottles_sold,
    revenue::DOUBLE AS revenue,
    volume_liters_sold::DOUBLE AS volume_liters_sold,
    volume_gallons_sold::DOUBLE AS volume_gallons_sold,
    _dlt_id, _dlt_load_id
FROM lines
