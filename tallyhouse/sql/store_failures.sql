-- Each listed store once for every test of its totals that it fails.
SELECT *, 'no_null_metrics' AS test_name FROM store_totals WHERE total_revenue IS NULL OR total_transactions IS NULL
UNION ALL SELECT *, 'no_negative_values'
FROM store_totals
WHERE total_revenue < 0 OR total_bottles_sold < 0 OR total_volume_liters < 0
