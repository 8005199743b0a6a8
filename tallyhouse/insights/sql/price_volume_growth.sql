WITH months AS (
    SELECT
        sales_month,
        category_name_standardized,
        sum(revenue)::DOUBLE AS dollars,
        sum(volume_liters_sold)::DOUBLE AS liters,
        dollars / liters AS price
    FROM fact
    WHERE revenue IS NOT NULL AND volume_liters_sold IS NOT NULL
    GROUP BY sales_month, category_name_standardized
    HAVING liters > 0
)
SELECT
    now.sales_month,
    now.category_name_standardized,
    now.dollars AS total_revenue,
    now.liters AS total_volume,
    now.price AS price_per_liter,
    now.dollars - earlier.dollars AS revenue_change,
    (now.liters - earlier.liters) * earlier.price AS volume_effect,
    (now.price - earlier.price) * now.liters AS price_effect
FROM months now
JOIN months earlier
    ON earlier.category_name_standardized = now.category_name_standardized
    AND earlier.sales_month = now.sales_month
    - INTERVAL 1 YEAR
