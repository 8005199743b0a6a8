SELECT
    month_start,
    field_name,
    count(*) AS present_count,
    count(*) FILTER (json_type(record, '$."' || field_name || '"') = 'NULL') AS null_count,
    any_value(month_records) - count(*) AS absent_count,
    field_name IN (SELECT column_name FROM (DESCRIBE sales_raw) WHERE NOT starts_with(column_name, '_dlt_')) AS is_known
FROM (
    SELECT month_start, record, month_records, unnest(list_distinct(json_keys(record))) AS field_name
    FROM (SELECT *, count(*) OVER (PARTITION BY month_start) AS month_records FROM page_records)
)
GROUP BY month_start, field_name
