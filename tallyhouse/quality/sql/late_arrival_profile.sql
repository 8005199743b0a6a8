SELECT
    _dlt_load_id AS load_id,
    count(*) AS row_count,
    count(*) FILTER (_dlt_load_id > first_load_id) AS redelivered_rows,
    count(*) FILTER (transaction_date IS NULL) AS undated_rows,
    frontier_date,
    count(*) FILTER (lateness > 10) AS beyond_lookback_rows,
    max(lateness)::INTEGER AS max_lateness_days
FROM (SELECT *, min(_dlt_load_id) OVER (PARTITION BY invoice_id) AS first_load_id FROM arrivals)
GROUP BY _dlt_load_id, frontier_date
