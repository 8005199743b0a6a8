SELECT
    category_name_standardized,
    coalesce(sum(revenue), 0)::DOUBLE AS total_revenue,
    (row_number() OVER (ORDER BY total_revenue DESC, category_name_standardized))::INTEGER AS revenue_rank
FROM fact
WHERE transaction_date IS NOT NULL AND category_name_standardized IS NOT NULL
GROUP BY category_name_standardized
