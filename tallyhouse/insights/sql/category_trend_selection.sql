SELECT
    sales_month,
    category_name_standardized,
    category_group,
    total_revenue::DOUBLE AS total_revenue,
    (dense_rank() OVER (ORDER BY first_place))::INTEGER AS selection_order
FROM (
    SELECT *, min(place) OVER (PARTITION BY category_name_standardized) AS first_place
    FROM (
        SELECT
            *,
            row_number() OVER (ORDER BY sales_month, total_revenue DESC NULLS LAST, category_name_standardized) AS place
        FROM category_series
        WHERE category_name_standardized IS NOT NULL
    )
)
QUALIFY selection_order <= 5
