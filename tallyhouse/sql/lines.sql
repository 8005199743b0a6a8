-- Each invoice line's newest delivery.
SELECT * FROM deliveries
QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY _dlt_load_id DESC, _dlt_id DESC) = 1
