WITH offers AS (
    SELECT DISTINCT _dlt_id, invoice_id, transaction_date, sales_month, _dlt_load_id < '1735689600' AS is_first
    FROM deliveries
    WHERE transaction_date IS NOT NULL
), verdicts AS (
    SELECT
        *,
        coalesce(max(transaction_date) FILTER (is_first) OVER (PARTITION BY sales_month), sales_month) AS first_cursor,
        bool_or(is_first) OVER (PARTITION BY invoice_id, transaction_date) AS came_first,
        is_first
            OR transaction_date > first_cursor
            OR (transaction_date = first_cursor AND NOT came_first) AS is_accepted
    FROM offers
)
SELECT
    sales_month AS month_start,
    count(*) FILTER (is_first) AS accepted_first,
    count(*) FILTER (is_accepted AND NOT is_first) AS accepted_second,
    count(*) FILTER (NOT is_accepted) AS skipped,
    max(transaction_date) FILTER (is_accepted) AS cursor_date
FROM verdicts
GROUP BY sales_month
