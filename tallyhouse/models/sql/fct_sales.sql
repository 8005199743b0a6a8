SELECT
    invoice_id,
    transaction_date,
    sales_month,
    year(transaction_date) AS calendar_year,
    month(transaction_date) AS calendar_month,
    vendor_name_standardized,
    category_name_standardized,
    category_group,
    spirit_type,
    store_id,
    store_name,
    county,
    city,
    item_id,
    item_description,
    bottles_sold,
    revenue::DOUBLE AS revenue,
    volume_liters_sold::DOUBLE AS volume_liters_sold,
    volume_gallons_sold::DOUBLE AS volume_gallons_sold,
    revenue::DOUBLE / nullif(volume_liters_sold, 0) AS price_per_liter,
    revenue::DOUBLE / nullif(bottles_sold, 0) AS avg_unit_price
FROM fact
