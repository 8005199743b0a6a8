WITH merged AS (
    SELECT * FROM lookback_lines
    UNION ALL SELECT * FROM earlier_lines ANTI JOIN lookback_lines USING (invoice_id)
)
SELECT
    f.invoice_id,
    CASE WHEN i.invoice_id IS NULL THEN 'MISSING' ELSE 'STALE' END AS drift,
    f.transaction_date AS full_date,
    f.revenue::DOUBLE AS full_revenue,
    i.transaction_date AS incremental_date,
    i.revenue::DOUBLE AS incremental_revenue
FROM lines f
LEFT JOIN merged i ON i.invoice_id = f.invoice_id
WHERE i.invoice_id IS NULL
    OR f.transaction_date IS DISTINCT FROM i.transaction_date
    OR f.store_id IS DISTINCT FROM i.store_id
    OR f.item_id IS DISTINCT FROM i.item_id
    OR f.revenue IS DISTINCT FROM i.revenue
