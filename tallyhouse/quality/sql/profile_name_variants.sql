SELECT
    field_name,
    raw_value,
    count(*) AS row_count,
    (row_number() OVER (PARTITION BY field_name ORDER BY raw_value))::INTEGER AS sort_order,
    field_name = 'category_name' AND raw_value ILIKE '%vodka%' AS is_vodka
FROM sales_raw UNPIVOT (raw_value FOR field_name IN (category_name, vendor_name))
GROUP BY field_name, raw_value
