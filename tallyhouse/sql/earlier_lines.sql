-- The lines as a run at the start of 2025 saw them.
SELECT * FROM deliveries
WHERE _dlt_load_id < '1735689600'
QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY _dlt_load_id DESC, _dlt_id DESC) = 1
