-- Every raw row, renamed, cleaned and typed. Amounts are decimals, so that sums are exact.
SELECT
    invoice_line_no AS invoice_id,
    store AS store_id,
    vendor_no AS vendor_id,
    itemno AS item_id,
    try_cast(regexp_extract(date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(T[0-9:.Z+-]+)?$', 1) AS DATE) AS transaction_date,
    upper(trim(name, E' \t\n\f\r')) AS store_name,
    upper(trim(city, E' \t\n\f\r')) AS city,
    upper(trim(county, E' \t\n\f\r')) AS county,
    upper(trim(zipcode, E' \t\n\f\r')) AS zipcode,
    upper(trim(category_name, E' \t\n\f\r')) AS category_name,
    upper(trim(vendor_name, E' \t\n\f\r')) AS vendor_name,
    upper(trim(im_desc, E' \t\n\f\r')) AS item_description,
    try_cast(regexp_extract(pack, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS pack_size,
    try_cast(
        regexp_extract(bottle_volume_ml, '^ *([+-]?[0-9]+(\.[0-9]+)?) *$', 1) AS DECIMAL(30, 8)
    ) AS bottle_volume_ml,
    try_cast(
        regexp_extract(state_bottle_cost, '^ *([+-]?[0-9]+(\.[0-9]+)?) *$', 1) AS DECIMAL(30, 8)
    ) AS state_bottle_cost,
    try_cast(
        regexp_extract(state_bottle_retail, '^ *([+-]?[0-9]+(\.[0-9]+)?) *$', 1) AS DECIMAL(30, 8)
    ) AS state_bottle_retail,
    try_cast(regexp_extract(sale_bottles, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS bottles_sold,
    try_cast(regexp_extract(sale_dollars, '^ *([+-]?[0-9]+(\.[0-9]+)?) *$', 1) AS DECIMAL(30, 8)) AS revenue,
    try_cast(regexp_extract(sale_liters, '^ *([+-]?[0-9]+(\.[0-9]+)?) *$', 1) AS DECIMAL(30, 8)) AS volume_liters_sold,
    try_cast(
        regexp_extract(sale_gallons, '^ *([+-]?[0-9]+(\.[0-9]+)?) *$', 1) AS DECIMAL(30, 8)
    ) AS volume_gallons_sold,
    _dlt_id,
    _dlt_load_id,
    CAST(date_trunc('month', transaction_date) AS DATE) AS sales_month,
    upper(trim(regexp_replace(r.vendor_name, '\s+', ' ', 'g'), ' ')) AS vendor_key,
    upper(trim(regexp_replace(r.category_name, '\s+', ' ', 'g'), ' ')) AS category_key,
    r AS as_stored
FROM sales_raw r
