SELECT
    category_name_standardized,
    category_group,
    count(total_revenue) AS month_count,
    avg(total_revenue) AS mean_revenue,
    stddev_samp(total_revenue) / nullif(abs(mean_revenue), 0) AS volatility,
    max(seasonal_index) - min(seasonal_index) AS seasonal_swing,
    stddev_samp(residual_revenue) / nullif(abs(mean_revenue), 0) AS unexplained_volatility
FROM category_series
WHERE category_name_standardized IS NOT NULL
GROUP BY category_name_standardized, category_group
