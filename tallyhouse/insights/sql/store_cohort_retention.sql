WITH orders_of_stores AS (
    SELECT store_id, sales_month, revenue, min(sales_month) OVER (PARTITION BY store_id) AS cohort_month
    FROM lines
    WHERE sales_month IS NOT NULL AND store_id IS NOT NULL
), cohorts AS (
    SELECT
        cohort_month,
        count(DISTINCT store_id) AS cohort_size,
        unnest(
            generate_series(0, date_diff('month', cohort_month, (SELECT max(sales_month) FROM orders_of_stores)))
        )::INTEGER AS months_since
    FROM orders_of_stores
    GROUP BY cohort_month
)
SELECT
    c.cohort_month, months_since, cohort_size,
    count(DISTINCT store_id) AS active_stores,
    coalesce(sum(revenue), 0)::DOUBLE AS total_revenue,
    active_stores / cohort_size AS retention
FROM cohorts c
LEFT JOIN orders_of_stores o
    ON o.cohort_month = c.cohort_month
    AND date_diff('month', o.cohort_month, o.sales_month) = months_since
GROUP BY c.cohort_month, months_since, cohort_size
