SELECT
    sales_month,
    count(*) AS fact_rows,
    count(DISTINCT invoice_id) AS transaction_count,
    sum(revenue)::DOUBLE AS total_revenue
FROM (
    SELECT *
    FROM (SELECT *, 1 AS run FROM earlier_lines UNION ALL SELECT *, 2 FROM lookback_lines)
    QUALIFY run = max(run) OVER (PARTITION BY invoice_id, item_id)
)
GROUP BY sales_month
