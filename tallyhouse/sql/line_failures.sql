-- Each line once for every row-level test that it fails.
SELECT invoice_id, 'date_not_null' AS test_name, as_stored.date AS raw_value FROM core WHERE transaction_date IS NULL
UNION ALL SELECT invoice_id, 'store_not_null', as_stored.store FROM core WHERE store_id IS NULL
UNION ALL SELECT invoice_id, 'bottles_not_null', as_stored.sale_bottles FROM core WHERE bottles_sold IS NULL
UNION ALL SELECT invoice_id, 'revenue_not_null', as_stored.sale_dollars FROM core WHERE revenue IS NULL
UNION ALL SELECT invoice_id, 'city_not_empty', as_stored.city FROM core WHERE city = ''
UNION ALL SELECT invoice_id, 'revenue_between', as_stored.sale_dollars
FROM core
WHERE revenue < -100000 OR revenue > 500000
