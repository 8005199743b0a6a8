SELECT field_name, field_value, count(*) AS row_count
FROM sales_raw UNPIVOT (field_value FOR field_name IN (city, address, zipcode))
WHERE county IS NULL
GROUP BY field_name, field_value
