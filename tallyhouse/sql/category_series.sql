-- The category mart.
SELECT *, trend_revenue * seasonal_index AS expected_revenue, total_revenue - expected_revenue AS residual_revenue
FROM (
    SELECT
        sales_month,
        category_name_standardized,
        category_group,
        sum(revenue) AS total_revenue,
        sum(volume_liters_sold) AS total_volume,
        count(*) AS transaction_count,
        lag(total_revenue, 1) OVER in_order AS prev_month_revenue,
        lag(total_revenue, 12) OVER in_order AS prev_year_revenue,
        (total_revenue - prev_month_revenue)::DOUBLE / nullif(prev_month_revenue, 0) AS mom_growth_pct,
        (total_revenue - prev_year_revenue)::DOUBLE / nullif(prev_year_revenue, 0) AS yoy_growth_pct,
        avg(total_revenue) OVER (in_order ROWS 2 PRECEDING) AS trend_revenue,
        avg(total_revenue) OVER (PARTITION BY category_name_standardized, category_group, month(sales_month))
            / nullif(
                avg(total_revenue) OVER (PARTITION BY category_name_standardized, category_group), 0
            ) AS seasonal_index
    FROM fact
    WHERE sales_month IS NOT NULL
    GROUP BY sales_month, category_name_standardized, category_group
    WINDOW in_order AS (PARTITION BY category_name_standardized, category_group ORDER BY sales_month)
)
