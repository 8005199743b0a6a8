-- Every raw row once, with the latest day of all earlier loads.
SELECT d.*, f.frontier_date, f.frontier_date - d.transaction_date AS lateness
FROM (SELECT DISTINCT invoice_id, _dlt_load_id, _dlt_id, transaction_date, sales_month, revenue FROM deliveries) d
JOIN (
    SELECT
        _dlt_load_id,
        max(max(transaction_date)) OVER (
            ORDER BY _dlt_load_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS frontier_date
    FROM deliveries
    GROUP BY _dlt_load_id
) f ON f._dlt_load_id = d._dlt_load_id
