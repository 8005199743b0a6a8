SELECT column_name, key_value, count(*) AS n_records, count(DISTINCT _dlt_load_id) AS load_count
FROM sales_raw UNPIVOT (key_value FOR column_name IN (invoice_line_no, _dlt_id))
GROUP BY column_name, key_value
HAVING count(*) > 1
