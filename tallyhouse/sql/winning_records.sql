SELECT * FROM page_records
WHERE is_accepted
QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY response_id DESC, position DESC) = 1
