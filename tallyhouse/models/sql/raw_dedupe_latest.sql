SELECT
    *,
    count(DISTINCT _dlt_id) OVER (PARTITION BY invoice_line_no) AS delivery_count,
    min(_dlt_load_id) OVER (PARTITION BY invoice_line_no) AS first_load_id
FROM sales_raw
QUALIFY row_number() OVER (PARTITION BY invoice_line_no ORDER BY _dlt_load_id DESC, _dlt_id DESC) = 1
