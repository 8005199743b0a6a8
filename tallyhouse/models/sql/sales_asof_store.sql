SELECT
    l.invoice_id,
    l.store_id,
    l.transaction_date,
    l.revenue::DOUBLE AS revenue,
    s.store_name,
    s.city,
    s.county,
    s.store_id IS NOT NULL AS matched
FROM lines l
LEFT JOIN sightings s ON s.store_id = l.store_id AND s.batch_date <= l.transaction_date
QUALIFY row_number() OVER (PARTITION BY l.invoice_id ORDER BY s.batch_date DESC) = 1
