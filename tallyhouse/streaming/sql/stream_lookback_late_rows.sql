SELECT
    sales_month,
    count(*) FILTER (NOT is_late) AS line_count,
    coalesce(sum(revenue) FILTER (NOT is_late), 0)::DOUBLE AS total_revenue,
    count(*) FILTER (is_late) AS late_rows
FROM (
    SELECT *, coalesce(lateness > 10, false) AS is_late
    FROM arrivals
    WHERE transaction_date IS NOT NULL
    QUALIFY is_late OR row_number() OVER (PARTITION BY invoice_id, is_late ORDER BY _dlt_load_id DESC, _dlt_id DESC) = 1
)
GROUP BY sales_month
