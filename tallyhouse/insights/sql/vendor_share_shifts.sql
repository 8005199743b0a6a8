WITH aged AS (
    SELECT vendor_name_standardized, revenue, date_diff('month', sales_month, max(sales_month) OVER ()) AS age
    FROM fact
    WHERE sales_month IS NOT NULL AND vendor_name_standardized IS NOT NULL
),
periods AS (
    SELECT
        vendor_name_standardized,
        coalesce(sum(revenue) FILTER (age >= 12), 0) AS earlier,
        coalesce(sum(revenue) FILTER (age < 12), 0) AS recent
    FROM aged
    WHERE age < 24
    GROUP BY vendor_name_standardized
)
SELECT
    vendor_name_standardized,
    earlier::DOUBLE AS earlier_revenue,
    recent::DOUBLE AS recent_revenue,
    earlier_revenue / nullif(sum(earlier) OVER (), 0) AS earlier_share,
    recent_revenue / nullif(sum(recent) OVER (), 0) AS recent_share,
    recent_share - earlier_share AS share_change,
    recent_share * recent_share - earlier_share * earlier_share AS hhi_change
FROM periods
