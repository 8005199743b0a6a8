SELECT test_name, count(failed) AS failures, failures = 0 AS passed
FROM unnest([
    'source_unique',
    'date_not_null',
    'store_not_null',
    'bottles_not_null',
    'revenue_not_null',
    'city_not_null',
    'city_not_empty',
    'revenue_between',
    'store_no_null_metrics',
    'store_no_negative_values',
    'staging_unique',
    'mart_reconciliation',
    'mart_grid',
    'store_coverage',
    'churn_logic'
]) tests(test_name)
LEFT JOIN (
    SELECT test_name AS failed FROM line_failures
    UNION ALL SELECT 'store_' || test_name FROM store_failures
    UNION ALL SELECT 'city_not_null' FROM core WHERE city IS NULL
    UNION ALL SELECT 'source_unique' FROM sales_raw GROUP BY invoice_line_no HAVING count(*) > 1
) ON failed = test_name
GROUP BY test_name
