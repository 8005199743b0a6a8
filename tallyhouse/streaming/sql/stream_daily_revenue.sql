SELECT
    transaction_date,
    transaction_type,
    count(*) AS line_count,
    coalesce(sum(revenue), 0)::DOUBLE AS total_revenue,
    coalesce(sum(volume_liters_sold), 0)::DOUBLE AS total_volume
FROM core
WHERE transaction_date IS NOT NULL
GROUP BY transaction_date, transaction_type
