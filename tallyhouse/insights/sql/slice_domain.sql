SELECT
    *,
    (row_number() OVER (PARTITION BY filter_name ORDER BY option_value))::INTEGER AS option_order,
    (SELECT min(transaction_date) FROM lines) AS min_date,
    (SELECT max(transaction_date) FROM lines) AS max_date
FROM (
    SELECT 'category' AS filter_name, category_name_standardized AS option_value
    FROM fact
    WHERE transaction_date IS NOT NULL
    UNION SELECT 'vendor', vendor_name_standardized FROM fact
)
WHERE option_value IS NOT NULL
