WITH closes AS (
    SELECT DISTINCT
        sales_month AS month, epoch(sales_month + INTERVAL 1 MONTH + INTERVAL 10 DAY)::BIGINT::VARCHAR AS closed_at
    FROM deliveries WHERE year(sales_month) BETWEEN 2020 AND 2030
), at_close AS (
    SELECT month, invoice_id, coalesce(sales_month = month, false) AS was_in, coalesce(revenue, 0) AS earlier
    FROM closes JOIN deliveries ON _dlt_load_id < closed_at
    QUALIFY row_number() OVER (PARTITION BY month, invoice_id ORDER BY _dlt_load_id DESC, _dlt_id DESC) = 1
), today AS (
    SELECT month, invoice_id, coalesce(revenue, 0) AS latest FROM lines JOIN closes ON month = sales_month
)
SELECT
    month AS sales_month,
    count(*) FILTER (was_in) AS closed_lines,
    count(latest) AS current_lines,
    coalesce(sum(earlier) FILTER (was_in), 0)::DOUBLE AS closed_revenue,
    coalesce(sum(latest) FILTER (was_in IS NULL), 0)::DOUBLE AS late_revenue,
    coalesce(sum(latest) FILTER (NOT was_in), 0)::DOUBLE AS moved_in_revenue,
    coalesce(sum(earlier) FILTER (latest IS NULL), 0)::DOUBLE AS moved_out_revenue,
    coalesce(sum(latest - earlier) FILTER (was_in), 0)::DOUBLE AS corrected_revenue,
    coalesce(sum(latest), 0)::DOUBLE AS current_revenue
FROM at_close FULL JOIN today USING (month, invoice_id)
WHERE was_in OR latest IS NOT NULL
GROUP BY month
