WITH winners AS (
    SELECT invoice_id, month_start, revenue
    FROM page_records
    WHERE is_accepted AND month_start BETWEEN DATE '2025-01-01' AND DATE '2025-06-01'
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY response_id DESC, position DESC) = 1
), final_rows AS (
    SELECT
        month_start,
        revenue,
        CASE WHEN invoice_id IN (SELECT invoice_id FROM lines) THEN 'updated' ELSE 'inserted' END AS origin
    FROM winners
    UNION ALL SELECT sales_month, revenue, 'kept' FROM lines ANTI JOIN winners USING (invoice_id)
)
SELECT
    month_start,
    count(*) FILTER (origin = 'inserted') AS inserted,
    count(*) FILTER (origin = 'updated') AS updated,
    count(origin) AS table_lines,
    coalesce(sum(revenue), 0)::DOUBLE AS table_revenue
FROM (SELECT unnest(generate_series(DATE '2025-01-01', DATE '2025-06-01', INTERVAL 1 MONTH))::DATE AS month_start)
LEFT JOIN final_rows USING (month_start)
GROUP BY month_start
