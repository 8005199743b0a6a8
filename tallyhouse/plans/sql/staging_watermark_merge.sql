WITH seen AS (
    SELECT
        invoice_id,
        revenue,
        _dlt_load_id,
        _dlt_id,
        CASE WHEN _dlt_load_id < '1704067200' THEN 1 WHEN _dlt_load_id < '1735689600' THEN 2 ELSE 3 END AS read_in,
        min(read_in) OVER (PARTITION BY invoice_id) AS first_read_in
    FROM deliveries
)
SELECT
    run::INTEGER AS run,
    count(*) FILTER (read_in = run) AS rows_read,
    count(DISTINCT invoice_id) FILTER (read_in = run AND first_read_in = run) AS inserted,
    count(DISTINCT invoice_id) FILTER (read_in = run AND first_read_in < run) AS updated,
    count(DISTINCT invoice_id) AS table_rows,
    coalesce(sum(revenue) FILTER (newness = 1), 0)::DOUBLE AS table_revenue,
    max(_dlt_load_id) AS watermark
FROM (
    SELECT *, row_number() OVER (PARTITION BY run, invoice_id ORDER BY _dlt_load_id DESC, _dlt_id DESC) AS newness
    FROM range(1, 5) runs(run)
    LEFT JOIN seen ON read_in <= run
)
GROUP BY run
