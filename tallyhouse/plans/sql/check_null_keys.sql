SELECT *, failures = 0 AS passed
FROM (
    SELECT 'source', 'invoice_line_no', count(*), count(*) - count(invoice_id) FROM page_records
    UNION ALL SELECT 'raw', 'invoice_line_no', count(*), count(*) - count(invoice_line_no) FROM sales_raw
    UNION ALL SELECT 'staging', 'invoice_id', count(*), count(*) - count(invoice_id) FROM lines
    UNION ALL SELECT 'staging', '_dlt_id', count(*), count(*) - count(_dlt_id) FROM lines
    UNION ALL SELECT 'core', 'invoice_id', count(*), count(*) - count(invoice_id) FROM lines
) AS tests (table_name, column_name, rows_tested, failures)
