-- The figures of a full refresh: catching up misses nothing.
SELECT sales_month, count(*) AS fact_rows, count(*) AS transaction_count, sum(revenue)::DOUBLE AS total_revenue
FROM lines
GROUP BY sales_month
