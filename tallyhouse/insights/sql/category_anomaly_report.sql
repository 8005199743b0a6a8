SELECT
    sales_month,
    category_name_standardized,
    category_group,
    total_revenue::DOUBLE AS total_revenue,
    expected_revenue,
    residual_revenue,
    residual_revenue / nullif(
        stddev_samp(residual_revenue) OVER (PARTITION BY category_name_standardized, category_group), 0
    ) AS z_score
FROM category_series
WHERE category_name_standardized IS NOT NULL
QUALIFY abs(z_score) > 2 AND abs(residual_revenue) > 1
