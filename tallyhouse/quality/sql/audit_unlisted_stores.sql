SELECT
    store_id,
    count(*) AS total_transactions,
    sum(revenue)::DOUBLE AS total_revenue,
    min(transaction_date) AS first_purchase_date,
    max(transaction_date) AS last_purchase_date
FROM lines l
WHERE NOT EXISTS (SELECT 1 FROM store_snapshots s WHERE s.store_id = l.store_id)
GROUP BY store_id
