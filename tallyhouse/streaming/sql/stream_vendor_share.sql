SELECT * EXCLUDE (dollars), sum(revenue_share * revenue_share) OVER (PARTITION BY sales_month) AS hhi_index
FROM (
    SELECT
        sales_month,
        vendor_name_standardized,
        count(*) AS transaction_count,
        coalesce(sum(revenue), 0) AS dollars,
        dollars::DOUBLE AS total_revenue,
        total_revenue / nullif(sum(dollars) OVER (PARTITION BY sales_month), 0) AS revenue_share
    FROM fact
    WHERE sales_month IS NOT NULL AND vendor_name_standardized IS NOT NULL
    GROUP BY sales_month, vendor_name_standardized
)
