SELECT
    transaction_date,
    count(*) AS line_count,
    count(DISTINCT _dlt_load_id) AS load_count,
    max(_dlt_load_id) AS last_load_id,
    coalesce(sum(revenue), 0)::DOUBLE AS total_revenue
FROM lines
GROUP BY transaction_date
