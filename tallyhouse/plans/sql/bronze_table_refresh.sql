SELECT
    year(transaction_date)::INTEGER AS year,
    month(transaction_date)::INTEGER AS month,
    count(*) AS row_count,
    count(*) FILTER (_dlt_load_id < '1735689600') AS rows_before_refresh,
    count(DISTINCT invoice_id) AS line_count,
    count(DISTINCT _dlt_load_id) AS load_count,
    min(transaction_date) AS first_date,
    max(transaction_date) AS last_date
FROM deliveries
GROUP BY 1, 2
