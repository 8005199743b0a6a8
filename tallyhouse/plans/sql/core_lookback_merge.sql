SELECT
    invoice_id, transaction_date, store_id, revenue::DOUBLE AS revenue,
    CASE WHEN revenue <= 0 THEN 'RETURN' ELSE 'SALE' END AS transaction_type,
    written_by_run
FROM (SELECT *, 1 AS written_by_run FROM earlier_lines UNION ALL SELECT *, 2 FROM lookback_lines)
QUALIFY written_by_run = max(written_by_run) OVER (PARTITION BY invoice_id)
